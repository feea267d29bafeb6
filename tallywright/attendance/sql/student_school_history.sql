-- Within a stay, a date's place among all the student's dates and among those at that school differ by a constant.
WITH days AS (
    SELECT student_id, attendance_date, school_code, bool_or(attendance_status = 'A') AS absent
    FROM attendance_daily_fact
    WHERE school_code IN (SELECT school_code FROM school_dimension)
    GROUP BY student_id, attendance_date, school_code
    QUALIFY school_code = min(school_code) OVER (PARTITION BY student_id, attendance_date)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY attendance_date)
            - row_number() OVER (PARTITION BY student_id, school_code ORDER BY attendance_date) AS island
    FROM days
), stays AS (
    SELECT student_id, school_code, min(attendance_date) AS first_date, max(attendance_date) AS last_date,
           count(*) AS days_marked, count(*) FILTER (absent) AS days_absent
    FROM islands
    GROUP BY student_id, school_code, island
)
SELECT student_id, (row_number() OVER in_order)::INTEGER AS stay_no, * EXCLUDE (student_id),
       lag(school_code) OVER in_order AS previous_school,
       last_date = max(last_date) OVER (PARTITION BY student_id) AS is_latest
FROM stays
WINDOW in_order AS (PARTITION BY student_id ORDER BY first_date)
