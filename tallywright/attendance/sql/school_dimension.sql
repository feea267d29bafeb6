SELECT @upper(l.code) AS school_code,
       @trim(l.name) AS school_name,
       @trim(l.school_level) AS school_level,
       @trim(l.cluster) AS cluster,
       @flag(l.title_i) AS is_title_i,
       (SELECT count(*) FROM student_roster_clean r WHERE r.school_code = @upper(l.code)) AS students_enrolled
FROM lookups l
WHERE list_name = 'school'
QUALIFY row_number() OVER (PARTITION BY @upper(l.code) ORDER BY l.code) = 1
