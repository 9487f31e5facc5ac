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
)
SELECT l.feature, CAST(c.position AS INTEGER) AS ordinal, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_missing,
       100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_pct,
       count(*) FILTER (WHERE isnan(raw)) AS n_nan, count(DISTINCT value) AS n_distinct,
       min(value) AS min, max(value) AS max, avg(value) AS mean,
       count(*) FILTER (WHERE value IN (7, 9, 77, 88, 99, 555, 777, 888, 999, 7777, 8888, 9999)) AS n_coded
FROM long l JOIN cols c USING (feature) GROUP BY l.feature, c.position
