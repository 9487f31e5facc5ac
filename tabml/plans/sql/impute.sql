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
levels AS (SELECT DISTINCT feature, value FROM long WHERE value IS NOT NULL),
lp AS (
  SELECT c.feature, c.position, count(l.value) AS n_levels, min(l.value) AS lmin, max(l.value) AS lmax,
         coalesce(bool_and(abs(l.value - round(l.value)) < 1e-6), false) AS integral,
         coalesce(bool_and(round_even(l.value, 0) IN (0, 1)), false) AS zero_one
  FROM cols c LEFT JOIN levels l USING (feature) GROUP BY c.feature, c.position
),
kinds AS (
  SELECT feature, position, n_levels, lmin, lmax,
         CASE WHEN n_levels = 0 THEN 'nominal'
              WHEN n_levels = 2 AND zero_one THEN 'binary'
              WHEN n_levels <= 20 AND integral AND lmax - lmin <= 6 THEN 'ordinal'
              WHEN n_levels <= 20 THEN 'nominal'
              ELSE 'continuous' END AS kind
  FROM lp
),
vc AS (SELECT feature, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY feature, value),
mode AS (SELECT feature, first(value ORDER BY n DESC, value) AS mode FROM vc GROUP BY feature),
st AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS std, quantile_cont(value, 0.5) AS median FROM long GROUP BY feature),
k2 AS (
  SELECT k.*, CASE WHEN lmin >= 0 AND lmax <= 1 AND n_levels BETWEEN 3 AND 7 THEN 'continuous' ELSE kind END AS kind2
  FROM kinds k
)
SELECT k2.feature, kind2 AS kind,
       CASE WHEN n_levels = 0 THEN -1.0
            WHEN kind2 = 'continuous' THEN CASE WHEN abs(mean - median) > 0.5 * std THEN median ELSE mean END
            ELSE mode END AS fill
FROM k2 LEFT JOIN mode USING (feature) LEFT JOIN st USING (feature)
