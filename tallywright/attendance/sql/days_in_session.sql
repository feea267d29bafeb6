SELECT @date(code) AS attendance_date, term, school_year
FROM lookups
WHERE list_name = 'calendar' AND attendance_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY attendance_date ORDER BY code) = 1 AND @flag(is_school_day)
