SELECT DISTINCT respondent_id, CAST(outcome AS INTEGER) AS outcome,
       CASE WHEN outcome > 0 THEN 1 ELSE 0 END AS y01, CASE WHEN outcome > 0 THEN 1 ELSE -1 END AS pm1
FROM train_outcomes
