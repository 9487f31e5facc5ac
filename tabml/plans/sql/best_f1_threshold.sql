WITH tr AS (SELECT DISTINCT * FROM respondents_train),
oc AS (SELECT DISTINCT respondent_id, outcome FROM train_outcomes),
lab AS (SELECT tr.*, CASE WHEN oc.outcome = 1 THEN 1 ELSE 0 END AS y FROM tr JOIN oc USING (respondent_id)),
w AS (SELECT DISTINCT model_id, feature, fill_value, center, scale, weight FROM fitted_weights),
best AS (SELECT model_id, threshold FROM fitted_models ORDER BY cv_f1 DESC, model_id LIMIT 1),
src AS (SELECT * FROM lab),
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
sl AS (SELECT s.respondent_id, s.p, s.threshold, l.y, l.state_code FROM scored s JOIN lab l USING (respondent_id)),
pn AS (SELECT p, sum(y) AS pos, count(*) - sum(y) AS neg FROM sl GROUP BY p),
cum AS (
  SELECT p AS threshold, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(neg) OVER (ORDER BY p DESC) AS fp,
         sum(pos) OVER () AS npos, sum(neg) OVER () AS nneg
  FROM pn
),
sweep AS (
  SELECT threshold, tp, fp, npos - tp AS fn, nneg - fp AS tn,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN npos = 0 THEN 0.0 ELSE tp / npos END AS recall,
         CASE WHEN nneg = 0 THEN 0.0 ELSE fp / nneg END AS fpr,
         CASE WHEN npos + nneg = 0 THEN 0.0 ELSE (tp + nneg - fp) / (npos + nneg) END AS accuracy
  FROM cum
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM sweep)
SELECT threshold, precision, recall, f1 FROM f ORDER BY f1 DESC, threshold DESC LIMIT 1
