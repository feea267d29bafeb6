-- Lay out every school day of every absent student; a spell is what lies between two other days.
WITH absent AS (
    SELECT student_id, attendance_date, max(is_unexcused_absence) AS unexcused, true AS away
    FROM attendance_daily_fact
    WHERE attendance_status = 'A'
    GROUP BY student_id, attendance_date
), year AS (
    SELECT *, count(*) FILTER (away IS NULL) OVER (PARTITION BY student_id ORDER BY attendance_date) AS breaks
    FROM (SELECT DISTINCT student_id, d.attendance_date FROM days_in_session d, absent)
    LEFT JOIN absent USING (student_id, attendance_date)
)
SELECT student_id,
       min(attendance_date) AS first_date,
       max(attendance_date) AS last_date,
       count(*) AS school_days,
       count(*) FILTER (unexcused = 1) AS unexcused_days
FROM year
WHERE away
GROUP BY student_id, breaks
HAVING count(*) >= 3
