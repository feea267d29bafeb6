SELECT @upper(code) AS facility_id, @trim(name) AS facility_name, @trim(l.facility_type) AS facility_type,
       @trim(l.city) AS city, @trim(l.county) AS county
FROM lookups l
WHERE list_name = 'facility'
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY code) = 1
