WITH judged_students AS MATERIALIZED (
    SELECT *, CASE
        WHEN @trim(grade_level) <> '' AND @upper(grade_level) <> 'K' AND @int(grade_level) IS NULL
          OR @trim(enrollment_date) <> '' AND @date(enrollment_date) IS NULL
          OR @trim(withdrawal_date) <> '' AND @date(withdrawal_date) IS NULL THEN 'unreadable'
        WHEN @date(enrollment_date) IS NULL THEN 'undated'
        WHEN @upper(school_code) IN (SELECT d.school_code FROM school_dimension AS d) THEN 'kept'
        ELSE 'unknown_school' END AS outcome
    FROM students
), judged_marks AS MATERIALIZED (
    SELECT a.*, CASE
        WHEN @trim(a.attendance_date) <> '' AND @date(a.attendance_date) IS NULL
          OR @trim(a.extract_ts) <> '' AND @time(a.extract_ts) IS NULL THEN 'unreadable'
        WHEN @date(a.attendance_date) IS NULL THEN 'undated'
        WHEN a.student_id IN (SELECT student_id FROM judged_students WHERE outcome <> 'kept') THEN 'held_student'
        -- On a day that has a merged mark, only its own status can make a row invalid.
        WHEN m.student_id IS NOT NULL AND coalesce(@upper(a.attendance_status), 'P') IN ('P', 'A', 'T')
         AND [@upper(a.school_code), @upper(a.attendance_status), nullif(@trim(a.absence_type), '')]
             IS DISTINCT FROM [m.school_code, m.attendance_status, m.absence_type] THEN 'superseded'
        ELSE 'kept' END AS outcome
    FROM attendance_daily AS a
    LEFT JOIN attendance_merge_corrections AS m
      ON m.student_id = a.student_id AND m.attendance_date = @date(a.attendance_date)
), kept_students AS MATERIALIZED (
    SELECT * EXCLUDE (outcome) FROM judged_students WHERE outcome = 'kept'
), kept_marks AS MATERIALIZED (
    SELECT * EXCLUDE (outcome) FROM judged_marks WHERE outcome = 'kept'
), built AS MATERIALIZED (
    SELECT * FROM attendance_build[students := kept_students, attendance_daily := kept_marks]
), report(table_name, outcome, row_count, control_total) AS (
    SELECT 'students', named, (SELECT count(*) FROM judged_students WHERE outcome = named), NULL
    FROM unnest(['unreadable', 'undated', 'unknown_school', 'kept']) AS outcomes(named)
    UNION ALL
    SELECT 'attendance_daily', named, (SELECT count(*) FROM judged_marks WHERE outcome = named), NULL
    FROM unnest(['unreadable', 'undated', 'held_student', 'superseded', 'kept']) AS outcomes(named)
    UNION ALL
    SELECT table_name, 'built', row_count, control_total FROM built
)
SELECT *, failed_checks = 0
          AND (SELECT 100 * count(*) FILTER (outcome <> 'kept') <= 2 * count(*) FROM judged_marks) AS published
FROM report, (SELECT DISTINCT failed_checks FROM built)
