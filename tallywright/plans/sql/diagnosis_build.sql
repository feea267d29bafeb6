WITH marts(table_name, row_count, summed) AS (
    SELECT 'facility_dimension', count(*), sum(1) FROM facility_dimension
    UNION ALL
    SELECT 'diagnosis_monthly_counts', count(*), sum(encounters) FROM diagnosis_monthly_counts
    UNION ALL
    SELECT 'diagnosis_top_ten', count(*), sum(encounters) FROM diagnosis_top_ten
    UNION ALL
    SELECT 'flu_weekly_alerts', count(*), sum(flu_encounters) FROM flu_weekly_alerts
    UNION ALL
    SELECT 'encounter_fact', count(*), sum(is_influenza::INTEGER) FROM encounter_fact
    UNION ALL
    SELECT 'encounter_data_quality', count(*), sum(codes_normalized) FROM encounter_data_quality_figures
    UNION ALL
    SELECT 'surveillance_series', count(*), sum(num_ili) FROM surveillance_ingest WHERE region = 'zr'
), gate AS (
    SELECT (SELECT count(*) FROM diagnosis_checks WHERE NOT passed) AS failed_checks,
           sum(unreadable)::BIGINT AS unreadable_values
    FROM check_unreadable_values
    WHERE table_name = 'encounters'
)
SELECT table_name, row_count, coalesce(summed, 0)::BIGINT AS control_total, failed_checks, unreadable_values,
       failed_checks + unreadable_values = 0 AS published
FROM marts, gate
