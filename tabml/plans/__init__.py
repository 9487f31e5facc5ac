"""Jobs over the survey tables; each takes (spark, data folder) and returns a DataFrame."""
