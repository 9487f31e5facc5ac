WITH tr AS (SELECT DISTINCT * FROM respondents_train),
oc AS (SELECT DISTINCT respondent_id, outcome FROM train_outcomes),
lab AS (SELECT tr.*, CASE WHEN oc.outcome = 1 THEN 1 ELSE 0 END AS y FROM tr JOIN oc USING (respondent_id)),
clean AS (
  SELECT respondent_id, y, CASE WHEN y = 1 THEN 1.0 ELSE -1.0 END AS t,
         CASE WHEN isnan(age_years) OR age_years IN (7, 9) THEN NULL ELSE age_years END AS age_years,
         CASE WHEN isnan(gen_health) OR gen_health IN (7, 9) THEN NULL ELSE gen_health END AS gen_health,
         CASE WHEN isnan(bp_high) OR bp_high IN (7, 9) THEN NULL ELSE bp_high END AS bp_high,
         CASE WHEN isnan(chol_high) OR chol_high IN (7, 9) THEN NULL ELSE chol_high END AS chol_high,
         CASE WHEN isnan(diabetes) OR diabetes IN (7, 9) THEN NULL ELSE diabetes END AS diabetes,
         CASE WHEN isnan(smoked_100) OR smoked_100 IN (7, 9) THEN NULL ELSE smoked_100 END AS smoked_100,
         CASE WHEN isnan(sex) OR sex IN (7, 9) THEN NULL ELSE sex END AS sex
  FROM lab
),
stats AS (
  SELECT count(*) AS n,
         avg(age_years) AS m_age_years, var_pop(age_years) * count(age_years) / count(*) AS v_age_years,
         avg(gen_health) AS m_gen_health, var_pop(gen_health) * count(gen_health) / count(*) AS v_gen_health,
         avg(bp_high) AS m_bp_high, var_pop(bp_high) * count(bp_high) / count(*) AS v_bp_high,
         avg(chol_high) AS m_chol_high, var_pop(chol_high) * count(chol_high) / count(*) AS v_chol_high,
         avg(diabetes) AS m_diabetes, var_pop(diabetes) * count(diabetes) / count(*) AS v_diabetes,
         avg(smoked_100) AS m_smoked_100, var_pop(smoked_100) * count(smoked_100) / count(*) AS v_smoked_100,
         avg(sex) AS m_sex, var_pop(sex) * count(sex) / count(*) AS v_sex
  FROM clean
),
x AS (
  SELECT c.respondent_id, c.y, c.t, 1.0 AS bias,
         (coalesce(c.age_years, s.m_age_years) - s.m_age_years) / sqrt(s.v_age_years) AS age_years,
         (coalesce(c.gen_health, s.m_gen_health) - s.m_gen_health) / sqrt(s.v_gen_health) AS gen_health,
         (coalesce(c.bp_high, s.m_bp_high) - s.m_bp_high) / sqrt(s.v_bp_high) AS bp_high,
         (coalesce(c.chol_high, s.m_chol_high) - s.m_chol_high) / sqrt(s.v_chol_high) AS chol_high,
         (coalesce(c.diabetes, s.m_diabetes) - s.m_diabetes) / sqrt(s.v_diabetes) AS diabetes,
         (coalesce(c.smoked_100, s.m_smoked_100) - s.m_smoked_100) / sqrt(s.v_smoked_100) AS smoked_100,
         (coalesce(c.sex, s.m_sex) - s.m_sex) / sqrt(s.v_sex) AS sex
  FROM clean c CROSS JOIN stats s
),
p AS (SELECT *, 1.0 / (1.0 + exp(-least(greatest(-0.5 * bias + 0.1 * age_years + 0.1 * gen_health + 0.1 * bp_high + 0.1 * chol_high + 0.1 * diabetes + 0.1 * smoked_100 + 0.1 * sex, -30.0), 30.0))) AS p FROM x),
g AS (
  SELECT -avg(y * ln(p + 1e-12) + (1 - y) * ln(1 - p + 1e-12)) + 3.96760508e-06 * ((-0.5) * (-0.5) + (0.1) * (0.1) + (0.1) * (0.1) + (0.1) * (0.1) + (0.1) * (0.1) + (0.1) * (0.1) + (0.1) * (0.1) + (0.1) * (0.1)) AS loss,
         avg(bias * (p - y)) + 2 * 3.96760508e-06 * (-0.5) AS bias, avg(age_years * (p - y)) + 2 * 3.96760508e-06 * (0.1) AS age_years, avg(gen_health * (p - y)) + 2 * 3.96760508e-06 * (0.1) AS gen_health, avg(bp_high * (p - y)) + 2 * 3.96760508e-06 * (0.1) AS bp_high, avg(chol_high * (p - y)) + 2 * 3.96760508e-06 * (0.1) AS chol_high, avg(diabetes * (p - y)) + 2 * 3.96760508e-06 * (0.1) AS diabetes, avg(smoked_100 * (p - y)) + 2 * 3.96760508e-06 * (0.1) AS smoked_100, avg(sex * (p - y)) + 2 * 3.96760508e-06 * (0.1) AS sex
  FROM p
)
SELECT feature, gradient, loss FROM (UNPIVOT g ON COLUMNS(* EXCLUDE (loss)) INTO NAME feature VALUE gradient)
