SELECT f.facility AS facility_id, week_start,
       count(*) AS total_encounters,
       count(*) FILTER (is_influenza) AS flu_encounters,
       count(*) FILTER (is_influenza) / count(*) AS share
FROM encounter_fact e, unnest([e.facility_id, 'ALL']) f(facility)
GROUP BY ALL
