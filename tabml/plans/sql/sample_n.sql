WITH tr AS (SELECT DISTINCT * FROM respondents_train),
oc AS (SELECT DISTINCT respondent_id, outcome FROM train_outcomes),
lab AS (SELECT tr.*, CASE WHEN oc.outcome = 1 THEN 1 ELSE 0 END AS y FROM tr JOIN oc USING (respondent_id))
SELECT respondent_id, y FROM lab ORDER BY CAST('0x' || substr(md5('42:' || CAST(respondent_id AS VARCHAR)), 1, 8) AS BIGINT), respondent_id LIMIT 5000
