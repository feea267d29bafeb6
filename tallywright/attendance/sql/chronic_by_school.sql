WITH rates AS (
    SELECT s.school_code, s.school_name, s.school_level, s.cluster,
           if(is_title_i, 'Title I', 'Non-Title I') AS title_i,
           count(*) AS students,
           count(*) FILTER (is_chronically_absent) AS chronic_students,
           count(*) FILTER (is_chronically_absent) / count(*) AS chronic_rate,
           sum(days_present) / sum(days_enrolled) AS attendance_rate
    FROM school_dimension s JOIN student_attendance_summary USING (school_code)
    WHERE days_enrolled >= 20 AND s.school_level IS NOT NULL AND s.cluster IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY chronic_rate DESC, school_code)::INTEGER AS position
FROM rates
