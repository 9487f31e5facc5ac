WITH tr AS (SELECT DISTINCT * FROM respondents_train),
oc AS (SELECT DISTINCT respondent_id, outcome FROM train_outcomes),
lab AS (SELECT tr.*, CASE WHEN oc.outcome = 1 THEN 1 ELSE 0 END AS y FROM tr JOIN oc USING (respondent_id)),
c AS (SELECT y, count(*) AS n FROM lab GROUP BY y)
SELECT y, n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM c
