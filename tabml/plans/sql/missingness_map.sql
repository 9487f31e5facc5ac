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
r AS (SELECT respondent_id, row_number() OVER (ORDER BY respondent_id) - 1 AS rn, count(*) OVER () AS n FROM tr)
SELECT CAST(floor(rn * 100 / n) AS INTEGER) AS bucket, feature, count(*) AS rows,
       avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate
FROM long JOIN r USING (respondent_id) GROUP BY 1, 2
