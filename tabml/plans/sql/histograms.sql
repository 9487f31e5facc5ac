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
rng AS (SELECT feature, min(value) AS lo0, max(value) AS hi0, count(value) AS valid FROM long WHERE value IS NOT NULL GROUP BY feature),
b AS (
  SELECT l.feature, CASE WHEN hi0 = lo0 THEN 1
                         ELSE least(50, 1 + CAST(floor(50.0 * (l.value - lo0) / (hi0 - lo0)) AS INTEGER)) END AS bin
  FROM long l JOIN rng USING (feature) WHERE l.value IS NOT NULL
)
SELECT b.feature, bin,
       CASE WHEN hi0 = lo0 THEN lo0 ELSE lo0 + (bin - 1) * ((hi0 - lo0) / 50.0) END AS lo,
       CASE WHEN hi0 = lo0 THEN hi0 ELSE lo0 + bin * ((hi0 - lo0) / 50.0) END AS hi,
       count(*) AS n, valid
FROM b JOIN rng USING (feature) GROUP BY b.feature, bin, lo0, hi0, valid
