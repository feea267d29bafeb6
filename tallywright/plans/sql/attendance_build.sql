WITH marts(table_name, row_count, summed) AS (
    SELECT 'school_dimension', count(*), sum(students_enrolled) FROM school_dimension
    UNION ALL
    SELECT 'attendance_daily_fact', count(*), sum(is_absent) FROM attendance_daily_fact
    UNION ALL
    SELECT 'student_attendance_summary', count(*), sum(days_present) FROM student_attendance_summary
    UNION ALL
    SELECT 'school_monthly_attendance', count(*), sum(student_days) FROM school_monthly_attendance
    UNION ALL
    SELECT 'attendance_data_quality', count(*), sum(row_count) FROM attendance_data_quality_figures
), gate AS (
    SELECT (SELECT count(*) FROM attendance_checks WHERE NOT passed) AS failed_checks,
           sum(unreadable)::BIGINT AS unreadable_values
    FROM check_unreadable_values
    WHERE table_name IN ('attendance_daily', 'students')
)
SELECT table_name, row_count, coalesce(summed, 0)::BIGINT AS control_total, failed_checks, unreadable_values,
       failed_checks + unreadable_values = 0 AS published
FROM marts, gate
