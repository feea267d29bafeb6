SELECT grade_level, grade_order, absence_tier,
       count(*) AS students,
       row_number() OVER (
           ORDER BY grade_order, list_position(['Sa', 'At', 'Ch', 'Se'], absence_tier[:2]), grade_level
       )::INTEGER AS position
FROM student_attendance_summary JOIN school_dimension s USING (school_code)
WHERE absence_tier <> 'Insufficient days' AND s.school_level IS NOT NULL AND s.cluster IS NOT NULL
GROUP BY grade_level, grade_order, absence_tier
