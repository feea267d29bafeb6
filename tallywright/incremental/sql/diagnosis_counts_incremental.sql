SELECT facility_id, month_start, age_group, icd10_code,
       count(*) AS encounters,
       count(*) FILTER (sent_at < '2026-04-01') AS first_load_encounters,
       max(CASE WHEN sent_at < '2026-04-01' THEN 1 WHEN sent_at < '2026-07-01' THEN 2 ELSE 3 END) AS last_delivery
FROM accepted_visits
GROUP BY ALL
