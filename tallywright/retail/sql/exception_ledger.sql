SELECT exception_id, check_name, match_status AS exception_type, @monday(business_date) AS week_start,
       business_date, store_id, city AS store, department, amount,
       if(match_status IN ('timing', 'late'), 'Low',
          if(match_status = 'missing' OR amount >= 500, 'High', if(amount >= 100, 'Medium', 'Low'))) AS severity,
       match_status IN ('timing', 'late') AS is_timing
FROM identified_exceptions LEFT JOIN store_xref USING (store_id)
