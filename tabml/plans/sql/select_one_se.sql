WITH cells AS (
  SELECT gamma, lambda_, arg_max(train_mean, (run_at, val_mean, train_mean)) AS train_mean,
         arg_max(val_mean, (run_at, val_mean, train_mean)) AS val_mean,
         arg_max(val_std, (run_at, val_mean, train_mean)) AS val_std
  FROM grid_cache WHERE max_iters = 400 AND n_folds = 5 GROUP BY gamma, lambda_
),
per AS (SELECT * FROM cells QUALIFY row_number() OVER (PARTITION BY lambda_ ORDER BY val_mean DESC, gamma) = 1),
top AS (SELECT val_mean - val_std / sqrt(5) AS bound FROM per ORDER BY val_mean DESC, lambda_ LIMIT 1)
SELECT gamma, lambda_, val_mean, bound FROM per CROSS JOIN top WHERE val_mean >= bound ORDER BY lambda_ DESC LIMIT 1
