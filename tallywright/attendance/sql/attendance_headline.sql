WITH choices AS (
    SELECT school_code, level_filter, cluster_filter
    FROM school_dimension, unnest([school_level, '%']) l(level_filter), unnest([cluster, '%']) c(cluster_filter)
    WHERE school_level IS NOT NULL AND cluster IS NOT NULL
), days AS (
    SELECT level_filter, cluster_filter,
           sum(m.student_days)::BIGINT AS student_days,
           sum(m.absences)::BIGINT AS absences,
           1 - sum(m.absences) / sum(m.student_days) AS attendance_rate,
           sum(unexcused_absences) / nullif(sum(m.absences), 0) AS unexcused_share
    FROM choices LEFT JOIN school_monthly_attendance m USING (school_code)
    GROUP BY ALL
), rated AS (
    SELECT level_filter, cluster_filter,
           count(*) FILTER (days_enrolled >= 20) AS students,
           count(*) FILTER (is_chronically_absent) AS chronic_students
    FROM choices LEFT JOIN student_attendance_summary USING (school_code)
    GROUP BY ALL
)
SELECT *, chronic_students / nullif(students, 0) AS chronic_rate
FROM days JOIN rated USING (level_filter, cluster_filter)
