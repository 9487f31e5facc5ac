WITH tr AS (SELECT DISTINCT * FROM respondents_train),
cols AS (
  SELECT unnest(k) AS feature, unnest(generate_series(1, len(k))) AS position
  FROM (SELECT json_keys(to_json(t)) AS k
        FROM (SELECT COLUMNS(* EXCLUDE (respondent_id, interview_lang)) FROM respondents_train LIMIT 1) t)
),
wide AS (SELECT respondent_id, coalesce(COLUMNS(* EXCLUDE (respondent_id, interview_lang)), -1e300) FROM tr),
cells AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (respondent_id)) INTO NAME feature VALUE raw),
long AS (
  SELECT respondent_id, feature, CASE WHEN raw = -1e300 THEN NULL ELSE raw END AS raw,
         CASE WHEN raw = -1e300 OR isnan(raw) THEN NULL ELSE raw END AS value
  FROM cells
),
pr AS (
  SELECT a.feature AS a, b.feature AS b, a.value AS x, b.value AS y
  FROM long a JOIN long b USING (respondent_id) WHERE a.value IS NOT NULL AND b.value IS NOT NULL
),
pm AS (
  SELECT c1.feature AS a, c2.feature AS b, c1.position AS i, c2.position AS j, count(pr.x) AS n_pairs,
         CASE WHEN count(pr.x) >= 2 AND var_pop(pr.x) > 0 AND var_pop(pr.y) > 0
              THEN CASE WHEN c1.feature = c2.feature THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(pr.x, pr.y))) END END AS r
  FROM cols c1 CROSS JOIN cols c2 LEFT JOIN pr ON pr.a = c1.feature AND pr.b = c2.feature
  GROUP BY 1, 2, 3, 4
),
hi AS (SELECT * FROM pm WHERE i < j AND abs(r) > 0.95)
SELECT a, b, r, CAST(row_number() OVER (ORDER BY abs(r) DESC, i, j) AS INTEGER) AS rank, count(*) OVER () AS n_high FROM hi
