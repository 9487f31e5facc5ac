WITH cells AS (
  SELECT gamma, lambda_, arg_max(train_mean, (run_at, val_mean, train_mean)) AS train_mean,
         arg_max(val_mean, (run_at, val_mean, train_mean)) AS val_mean,
         arg_max(val_std, (run_at, val_mean, train_mean)) AS val_std
  FROM grid_cache WHERE max_iters = 400 AND n_folds = 5 GROUP BY gamma, lambda_
),
g AS (SELECT *, train_mean - val_mean AS gap FROM cells),
has AS (SELECT count(*) > 0 AS any_small FROM g WHERE gap <= 0.01)
SELECT gamma, lambda_, val_mean, gap, CASE WHEN any_small THEN 'gap' ELSE 'penalized' END AS rule
FROM g CROSS JOIN has
WHERE NOT any_small OR gap <= 0.01
ORDER BY CASE WHEN any_small THEN val_mean ELSE val_mean - 0.5 * greatest(gap, 0) END DESC, gamma, lambda_
LIMIT 1
