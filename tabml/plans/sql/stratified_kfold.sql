WITH tr AS (SELECT DISTINCT * FROM respondents_train),
oc AS (SELECT DISTINCT respondent_id, outcome FROM train_outcomes),
lab AS (SELECT tr.*, CASE WHEN oc.outcome = 1 THEN 1 ELSE 0 END AS y FROM tr JOIN oc USING (respondent_id)),
r AS (
  SELECT respondent_id, y, row_number() OVER (PARTITION BY y ORDER BY CAST('0x' || substr(md5('42:' || CAST(respondent_id AS VARCHAR)), 1, 8) AS BIGINT), respondent_id) - 1 AS rn,
         count(*) OVER (PARTITION BY y) AS n
  FROM lab
),
q AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM r)
SELECT respondent_id, y,
       CAST(CASE WHEN rn < rem * (q + 1) THEN rn // (q + 1) ELSE rem + (rn - rem * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fold
FROM q
