SELECT facility_id, month_start, age_group, icd10_code, count(*) AS encounters
FROM encounter_fact
GROUP BY ALL
