"""Column expressions shared by the jobs: missing values, hashes, scores, ratios."""
