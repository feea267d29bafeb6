SELECT encounter_id, min(r.facility_id) AS facility_id, min(r.encounter_date) AS encounter_date,
       count(*) AS versions_sent, string_agg(DISTINCT dq_status, ', ' ORDER BY dq_status) AS reasons
FROM encounter_label_rows r ANTI JOIN encounter_fact USING (encounter_id)
WHERE dq_status <> 'duplicate'
GROUP BY encounter_id
