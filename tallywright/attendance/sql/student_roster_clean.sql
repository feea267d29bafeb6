SELECT student_id,
       @upper(s.school_code) AS school_code,
       @upper(s.grade_level) AS grade_level,
       if(@upper(s.grade_level) = 'K', 0, @int(s.grade_level)) AS grade_order,
       @date(s.enrollment_date) AS enrollment_date,
       @date(s.withdrawal_date) AS withdrawal_date
FROM students s
