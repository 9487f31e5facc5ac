WITH tr AS (SELECT DISTINCT * FROM respondents_train),
both_ AS (
  SELECT 'train' AS side, respondent_id, coalesce(COLUMNS(* EXCLUDE (respondent_id, interview_lang)), 'NaN'::DOUBLE) FROM tr
  UNION ALL
  SELECT 'test', respondent_id, coalesce(COLUMNS(* EXCLUDE (respondent_id, interview_lang)), 'NaN'::DOUBLE) FROM respondents_test
),
cells AS (UNPIVOT both_ ON COLUMNS(* EXCLUDE (side, respondent_id)) INTO NAME feature VALUE raw),
long AS (SELECT side, feature, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS value FROM cells),
rng AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long WHERE side = 'train' GROUP BY feature),
b AS (
  SELECT l.side, l.feature, l.value,
         CASE WHEN l.value IS NULL THEN 0
              WHEN r.hi = r.lo OR r.hi IS NULL THEN 1
              ELSE least(10, greatest(1, 1 + CAST(floor(10.0 * (l.value - r.lo) / (r.hi - r.lo)) AS INTEGER))) END AS bin
  FROM long l JOIN rng r USING (feature)
),
counts AS (SELECT feature, side, bin, count(*) AS n FROM b GROUP BY 1, 2, 3),
shares AS (SELECT feature, side, bin, n / sum(n) OVER (PARTITION BY feature, side) AS share FROM counts),
bins AS (SELECT DISTINCT feature, bin FROM counts),
psi AS (
  SELECT k.feature,
         sum((greatest(coalesce(te.share, 0), 1e-6) - greatest(coalesce(tr.share, 0), 1e-6))
             * ln(greatest(coalesce(te.share, 0), 1e-6) / greatest(coalesce(tr.share, 0), 1e-6))) AS psi
  FROM bins k
  LEFT JOIN shares tr ON tr.feature = k.feature AND tr.bin = k.bin AND tr.side = 'train'
  LEFT JOIN shares te ON te.feature = k.feature AND te.bin = k.bin AND te.side = 'test'
  GROUP BY k.feature
),
summary AS (
  SELECT feature,
         avg(CASE WHEN side = 'train' THEN (value IS NULL)::DOUBLE END) AS train_missing_share,
         avg(CASE WHEN side = 'test' THEN (value IS NULL)::DOUBLE END) AS test_missing_share,
         avg(CASE WHEN side = 'train' THEN value END) AS train_mean,
         avg(CASE WHEN side = 'test' THEN value END) AS test_mean
  FROM long GROUP BY feature
)
SELECT s.feature, train_missing_share, test_missing_share, train_mean, test_mean, psi
FROM summary s JOIN psi USING (feature)
