WITH slices AS (
    SELECT f.facility AS facility_id, month_start, a.age AS age_group, c.category AS dx_category, icd10_code,
           count(*) AS encounters
    FROM encounter_fact e,
         unnest([e.facility_id, 'ALL']) f(facility),
         unnest([e.age_group, 'ALL']) a(age),
         unnest([e.dx_category, 'ALL']) c(category)
    GROUP BY ALL
)
SELECT s.facility_id, s.month_start, s.age_group, s.dx_category,
       row_number() OVER (slice ORDER BY s.encounters DESC, s.icd10_code)::INTEGER AS dx_rank,
       s.icd10_code, s.encounters,
       s.encounters / sum(s.encounters) OVER slice AS share_of_slice,
       p.encounters AS prior_month_encounters,
       (s.encounters - p.encounters) / p.encounters AS change_vs_prior
FROM slices s
LEFT JOIN slices p
  ON p.facility_id = s.facility_id AND p.age_group = s.age_group AND p.icd10_code = s.icd10_code
 AND p.dx_category IS NOT DISTINCT FROM s.dx_category AND p.month_start + INTERVAL 1 MONTH = s.month_start
WINDOW slice AS (PARTITION BY s.facility_id, s.month_start, s.age_group, s.dx_category)
QUALIFY dx_rank <= 10
