SELECT facility_id, month_start, dx_rank, icd10_code, encounters,
       round(@exact(share_of_slice), 4)::DECIMAL(9, 4) AS share_of_visits,
       prior_month_encounters,
       round(@exact(change_vs_prior), 4)::DECIMAL(18, 4) AS pct_change_vs_prior
FROM explore_top_diagnoses
WHERE age_group = 'ALL' AND dx_category = 'ALL'
