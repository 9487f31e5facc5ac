WITH w AS (SELECT DISTINCT model_id, feature, fill_value, center, scale, weight FROM fitted_weights),
swide AS (SELECT respondent_id, coalesce(COLUMNS(* EXCLUDE (respondent_id, interview_lang)), 'NaN'::DOUBLE) FROM respondents_test),
scells AS (UNPIVOT swide ON COLUMNS(* EXCLUDE (respondent_id)) INTO NAME feature VALUE raw),
terms AS (
  SELECT w.model_id, s.respondent_id,
         sum(CASE WHEN w.scale = 0 OR w.scale IS NULL THEN 0
                  ELSE w.weight * (coalesce(CASE WHEN isnan(s.raw) THEN NULL ELSE s.raw END, w.fill_value) - w.center) / w.scale END) AS s
  FROM w JOIN scells s ON s.feature = w.feature GROUP BY 1, 2
),
z AS (
  SELECT m.model_id, r.respondent_id, m.threshold,
         coalesce((SELECT weight FROM w WHERE w.model_id = m.model_id AND w.feature = '__bias__'), 0) + coalesce(t.s, 0) AS z
  FROM fitted_models m CROSS JOIN (SELECT respondent_id FROM respondents_test) r
  LEFT JOIN terms t ON t.model_id = m.model_id AND t.respondent_id = r.respondent_id
),
p AS (SELECT model_id, respondent_id, threshold, 1.0 / (1.0 + exp(-least(greatest(z, -30.0), 30.0))) AS probability FROM z)
SELECT model_id, respondent_id, probability, CASE WHEN probability >= threshold THEN 1 ELSE -1 END AS prediction FROM p
