WITH wide AS (SELECT respondent_id, coalesce(COLUMNS(* EXCLUDE (respondent_id, interview_lang)), 'NaN'::DOUBLE) FROM respondents_test),
cells AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (respondent_id)) INTO NAME feature VALUE raw)
SELECT feature, avg(CASE WHEN isnan(raw) THEN 1.0 ELSE 0.0 END) AS missing_share,
       avg(CASE WHEN isnan(raw) THEN 1.0 ELSE 0.0 END) < 0.30 AS kept
FROM cells GROUP BY feature
