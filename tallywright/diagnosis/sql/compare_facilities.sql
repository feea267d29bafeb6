WITH sizes AS (
    SELECT f.facility, count(*) AS visits
    FROM encounter_fact, unnest([facility_id, 'ALL']) f(facility)
    GROUP BY ALL
), busiest AS (
    SELECT * FROM sizes WHERE facility <> 'ALL' ORDER BY visits DESC, facility LIMIT 1
), sides AS (
    SELECT a.facility AS facility_a, b.facility AS facility_b, icd10_code,
           count(*) FILTER (facility_id = a.facility) AS encounters_a,
           count(*) FILTER (b.facility IN (facility_id, 'ALL')) AS encounters_b,
           a.visits AS visits_a, b.visits AS visits_b
    FROM encounter_fact, busiest a, sizes b
    WHERE a.facility <> b.facility
    GROUP BY ALL
)
SELECT * EXCLUDE (visits_a, visits_b),
       encounters_a / visits_a AS share_a, encounters_b / visits_b AS share_b, share_a - share_b AS share_gap
FROM sides
WHERE encounters_a + encounters_b > 0
