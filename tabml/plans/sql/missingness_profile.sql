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
m AS (SELECT feature, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_missing FROM long GROUP BY feature),
p AS (SELECT m.*, c.position, 100.0 * n_missing / n_rows AS missing_pct FROM m JOIN cols c USING (feature))
SELECT feature, n_missing, missing_pct, 100 - missing_pct AS valid_pct,
       CAST(row_number() OVER (ORDER BY missing_pct DESC, position) AS INTEGER) AS worst_rank,
       sum(CASE WHEN missing_pct > 50 THEN 1 ELSE 0 END) OVER () AS over50,
       sum(CASE WHEN missing_pct > 80 THEN 1 ELSE 0 END) OVER () AS over80,
       sum(CASE WHEN missing_pct > 95 THEN 1 ELSE 0 END) OVER () AS over95
FROM p
