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
d AS (SELECT feature, count(DISTINCT value) AS n_distinct FROM long GROUP BY feature)
SELECT feature, n_distinct,
       CASE WHEN n_distinct = 2 THEN 'binary' WHEN n_distinct BETWEEN 3 AND 10 THEN 'le10' WHEN n_distinct BETWEEN 11 AND 50 THEN 'le50'
            WHEN n_distinct > 100 THEN 'gt100' ELSE 'other' END AS band,
       n_distinct BETWEEN 1 AND 6 AS low_card
FROM d
