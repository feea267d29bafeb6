-- Every cleaned row with its status and the time at which it was sent.
WITH cleaned AS (
    SELECT @trim(e.encounter_id) AS encounter_id,
           @upper(e.facility_id) AS facility_id,
           @date(e.encounter_date) AS encounter_date,
           @int(e.patient_age) AS patient_age,
           @upper(e.patient_sex) AS patient_sex,
           @trim(e.encounter_type) AS encounter_type,
           primary_dx_code AS raw_dx_code,
           regexp_replace(nullif(@upper(primary_dx_code), ''), '^([^.]{3})([^.]+)$', '\1.\2') AS icd10_code,
           icd10_code IS DISTINCT FROM @trim(primary_dx_code) AS code_was_normalized,
           @time(extract_ts) AS sent_at,
           row_number() OVER (
               PARTITION BY [e.encounter_id, e.facility_id, e.encounter_date, primary_dx_code, e.patient_age,
                   e.patient_sex]
               ORDER BY sent_at, @trim(e.encounter_type)
           ) AS sending
    FROM encounters e
)
SELECT * EXCLUDE (sending),
       CASE WHEN sending > 1 THEN 'duplicate'
            WHEN (encounter_date BETWEEN '2024-10-01' AND '2026-09-30') IS NOT TRUE THEN 'invalid_date'
            WHEN (facility_id IN (SELECT facility_id FROM facility_dimension)) IS NOT TRUE THEN 'unknown_facility'
            WHEN icd10_code IS NULL THEN 'missing_code'
            WHEN icd10_code NOT IN (SELECT code FROM lookups WHERE list_name = 'diagnosis') THEN 'invalid_code'
            ELSE 'valid' END AS dq_status
FROM cleaned
