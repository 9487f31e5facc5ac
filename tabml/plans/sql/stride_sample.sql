WITH r AS (SELECT respondent_id, row_number() OVER (ORDER BY respondent_id) - 1 AS rank
           FROM (SELECT DISTINCT respondent_id FROM respondents_train))
SELECT respondent_id, rank FROM r WHERE rank % 50 = 0
