WITH builds AS (
    SELECT 'attendance' AS domain, * FROM attendance_build
    UNION ALL
    SELECT 'diagnosis', * FROM diagnosis_build
    UNION ALL
    SELECT 'retail', * FROM retail_build
)
SELECT domain, count(*)::INTEGER AS marts, sum(row_count)::BIGINT AS mart_rows, failed_checks, unreadable_values,
       b.published AS passed, (SELECT bool_and(published) FROM builds) AS published
FROM builds b
GROUP BY domain, failed_checks, unreadable_values, b.published
