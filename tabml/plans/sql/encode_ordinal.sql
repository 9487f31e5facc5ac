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
ord AS (SELECT feature, n_levels FROM kinds WHERE kind = 'ordinal'),
lv AS (
  SELECT l.feature, l.value, (dense_rank() OVER (PARTITION BY l.feature ORDER BY l.value) - 1) / greatest(o.n_levels - 1, 1) AS s
  FROM levels l JOIN ord o USING (feature)
),
twide AS (SELECT respondent_id, coalesce(COLUMNS(* EXCLUDE (respondent_id, interview_lang)), 'NaN'::DOUBLE) FROM respondents_test),
tcells AS (UNPIVOT twide ON COLUMNS(* EXCLUDE (respondent_id)) INTO NAME feature VALUE raw),
both_ AS (
  SELECT 'train' AS split, respondent_id, feature, value FROM long
  UNION ALL
  SELECT 'test', respondent_id, feature, CASE WHEN isnan(raw) THEN NULL ELSE raw END FROM tcells
)
SELECT b.split, b.respondent_id, b.feature, b.value,
       CASE WHEN b.value IS NULL THEN NULL ELSE coalesce(lv.s, 1.0) END AS score
FROM both_ b JOIN ord USING (feature) LEFT JOIN lv ON lv.feature = b.feature AND lv.value = b.value
