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
tc AS (
  SELECT l.feature, c.position, count(*) AS n,
         CASE WHEN var_pop(l.value) > 0 AND var_pop(l.y) > 0 THEN greatest(-1.0, least(1.0, corr(l.value, l.y))) END AS r
  FROM long l JOIN cols c USING (feature) WHERE l.value IS NOT NULL GROUP BY l.feature, c.position HAVING count(*) > 10
),
rk AS (SELECT feature, CAST(row_number() OVER (ORDER BY abs(r) DESC, position) AS INTEGER) AS rank FROM tc WHERE r IS NOT NULL)
SELECT tc.feature, n, r, rk.rank, abs(r) > 0.3 AS gt0_3, abs(r) > 0.1 AS gt0_1, abs(r) < 0.05 AS lt0_05
FROM tc LEFT JOIN rk USING (feature)
