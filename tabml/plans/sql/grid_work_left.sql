SELECT DISTINCT gamma, lambda_, CAST(max_iters AS INTEGER) AS max_iters FROM tuning_candidates c
WHERE lambda_ IS NOT NULL AND NOT isnan(lambda_)
  AND NOT EXISTS (SELECT 1 FROM grid_cache g WHERE g.max_iters = c.max_iters AND g.n_folds = 5
                  AND abs(g.gamma - c.gamma) <= 1e-5 * abs(c.gamma) AND abs(g.lambda_ - c.lambda_) <= 1e-5 * abs(c.lambda_))
