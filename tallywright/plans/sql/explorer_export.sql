-- An entry's index is the number of entries before it.
SELECT (SELECT count(*) FROM facility_dimension f WHERE f.facility_id < c.facility_id)::INTEGER AS facility_index,
       (dense_rank() OVER (ORDER BY month_start) - 1)::INTEGER AS month_index,
       (list_position(['0-4', '5-17', '18-44', '45-64', '65+'], age_group) - 1)::INTEGER AS age_index,
       (SELECT count(*) FROM lookups WHERE list_name = 'diagnosis' AND code < icd10_code)::INTEGER AS code_index,
       encounters, facility_id, month_start, age_group, icd10_code
FROM diagnosis_monthly_counts c
