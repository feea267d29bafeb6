-- The visit fact, with the time at which each visit was first sent.
SELECT encounter_id, facility_id, encounter_date,
       date_trunc('month', encounter_date)::DATE AS month_start,
       @sunday(encounter_date) AS week_start,
       CASE WHEN patient_age >= 65 OR patient_age IS NULL THEN '65+'
            WHEN patient_age >= 45 THEN '45-64'
            WHEN patient_age >= 18 THEN '18-44'
            WHEN patient_age >= 5 THEN '5-17'
            ELSE '0-4' END AS age_group,
       patient_sex, encounter_type, icd10_code,
       category AS dx_category,
       @flag(l.is_influenza) AS is_influenza,
       sent_at
FROM timed_visit_labels
JOIN lookups l ON list_name = 'diagnosis' AND code = icd10_code
WHERE dq_status = 'valid'
