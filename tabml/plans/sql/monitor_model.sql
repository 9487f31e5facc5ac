WITH t0 AS (SELECT 1),
w AS (SELECT DISTINCT model_id, feature, fill_value, center, scale, weight FROM fitted_weights),
best AS (SELECT model_id, threshold FROM fitted_models ORDER BY cv_f1 DESC, model_id LIMIT 1),
src AS (SELECT * FROM respondents_train QUALIFY row_number() OVER (PARTITION BY respondent_id) = 1),
swide AS (SELECT respondent_id, coalesce(COLUMNS(* EXCLUDE (respondent_id)), 'NaN'::DOUBLE) FROM (SELECT COLUMNS(lambda c: c NOT IN ('interview_lang', 'y')) FROM src)),
scells AS (UNPIVOT swide ON COLUMNS(* EXCLUDE (respondent_id)) INTO NAME feature VALUE raw),
terms AS (
  SELECT w.model_id, s.respondent_id,
         sum(CASE WHEN w.scale = 0 OR w.scale IS NULL THEN 0
                  ELSE w.weight * (coalesce(CASE WHEN isnan(s.raw) THEN NULL ELSE s.raw END, w.fill_value) - w.center) / w.scale END) AS s
  FROM w JOIN scells s ON s.feature = w.feature GROUP BY 1, 2
),
z AS (
  SELECT b.model_id, r.respondent_id, b.threshold,
         coalesce((SELECT weight FROM w WHERE w.model_id = b.model_id AND w.feature = '__bias__'), 0) + coalesce(t.s, 0) AS z
  FROM best b CROSS JOIN (SELECT respondent_id FROM src) r
  LEFT JOIN terms t ON t.model_id = b.model_id AND t.respondent_id = r.respondent_id
),
scored AS (
  SELECT model_id, respondent_id, threshold, 1.0 / (1.0 + exp(-least(greatest(z, -30.0), 30.0))) AS p FROM z
),
outcomes AS (SELECT respondent_id, max(outcome) AS outcome FROM train_outcomes WHERE outcome IN (1, -1) GROUP BY 1),
judged AS (
  SELECT CASE WHEN isnan(src.iyear) THEN NULL ELSE src.iyear END AS iyear, CASE WHEN isnan(src.imonth) THEN NULL ELSE src.imonth END AS imonth,
         p, p >= threshold AS warned, outcome
  FROM src JOIN scored USING (respondent_id) LEFT JOIN outcomes USING (respondent_id)
),
months AS (
  SELECT iyear, imonth, count(*) AS interviews, count(*) FILTER (outcome IS NULL) AS pending, count(*) FILTER (outcome = 1) AS positives,
         avg(p) FILTER (outcome IS NOT NULL) AS mean_probability,
         count(*) FILTER (warned AND outcome IS NOT NULL) AS warnings, count(*) FILTER (warned AND outcome = 1) AS hits
  FROM judged GROUP BY 1, 2
)
SELECT iyear, imonth, interviews, pending, positives, mean_probability,
       coalesce(hits / nullif(warnings, 0), 0) AS precision, coalesce(hits / nullif(positives, 0), 0) AS recall,
       coalesce(2 * hits / nullif(warnings + positives, 0), 0) AS f1
FROM months
