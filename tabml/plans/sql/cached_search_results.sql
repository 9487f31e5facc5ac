SELECT gamma, lambda_, CAST(max_iters AS INTEGER) AS max_iters, CAST(n_folds AS INTEGER) AS n_folds,
       arg_max(train_mean, (run_at, val_mean, train_mean)) AS train_mean,
       arg_max(train_std, (run_at, val_mean, train_mean)) AS train_std,
       arg_max(val_mean, (run_at, val_mean, train_mean)) AS val_mean,
       arg_max(val_std, (run_at, val_mean, train_mean)) AS val_std,
       max(run_at) AS run_at, count(*) AS runs
FROM grid_cache GROUP BY gamma, lambda_, max_iters, n_folds
