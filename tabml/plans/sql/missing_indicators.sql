WITH tr AS (SELECT DISTINCT * FROM respondents_train),
oc AS (SELECT DISTINCT respondent_id, outcome FROM train_outcomes),
lab AS (SELECT tr.*, CASE WHEN oc.outcome = 1 THEN 1 ELSE 0 END AS y FROM tr JOIN oc USING (respondent_id)),
cols AS (
  SELECT unnest(k) AS feature, unnest(generate_series(1, len(k))) AS position
  FROM (SELECT json_keys(to_json(t)) AS k
        FROM (SELECT COLUMNS(* EXCLUDE (respondent_id, interview_lang)) FROM respondents_train LIMIT 1) t)
),
wide AS (SELECT respondent_id, y, coalesce(COLUMNS(* EXCLUDE (respondent_id, interview_lang, y)), 'NaN'::DOUBLE) FROM lab),
cells AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (respondent_id, y)) INTO NAME feature VALUE raw),
long AS (SELECT respondent_id, y, feature, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS value FROM cells),
mi AS (
  SELECT l.feature, c.position, count(*) AS n, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS prevalence,
         CASE WHEN var_pop(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) > 0 AND var_pop(y) > 0
              THEN abs(corr(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END, y)) * count(*) / (count(*) - 1) ELSE 0.0 END AS score
  FROM long l JOIN cols c USING (feature) GROUP BY l.feature, c.position
),
s AS (SELECT *, prevalence >= 0.1 AND prevalence <= 0.9 AND score > 0.1 AS selected FROM mi)
SELECT feature, prevalence, score, selected,
       CASE WHEN selected THEN CAST(row_number() OVER (PARTITION BY selected ORDER BY position) AS INTEGER) END AS position,
       feature || '_isnan' AS flag
FROM s
