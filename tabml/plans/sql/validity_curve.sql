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
v AS (SELECT feature, 100.0 * count(value) / count(*) AS valid_pct FROM long GROUP BY feature)
SELECT CAST(r.t AS INTEGER) AS t, (SELECT count(*) FROM v WHERE v.valid_pct >= r.t) AS n_features
FROM range(0, 101) r(t)
