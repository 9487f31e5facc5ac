WITH d AS (SELECT DISTINCT respondent_id, CAST(outcome AS INTEGER) AS outcome FROM train_outcomes)
SELECT outcome, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM d GROUP BY outcome
