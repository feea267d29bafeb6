WITH due AS (
    SELECT student_id, school_code, attendance_date
    FROM student_roster_clean, days_in_session
    WHERE attendance_date >= coalesce(enrollment_date, attendance_date)
      AND attendance_date <= coalesce(withdrawal_date, attendance_date)
      AND attendance_date <= (SELECT max(attendance_date) FROM attendance_daily_fact)
), marked AS (
    SELECT DISTINCT student_id, attendance_date, attendance_date AS marked_on FROM attendance_daily_fact
)
SELECT student_id, school_code, count(*) AS days_expected, count(marked_on) AS days_marked,
       count(*) FILTER (marked_on IS NULL) AS days_missing, max(marked_on) AS last_marked_date
FROM due LEFT JOIN marked USING (student_id, attendance_date)
GROUP BY student_id, school_code
HAVING days_missing > 0
