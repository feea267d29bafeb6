SELECT exception_id, check_name, match_status AS exception_type,
       '$' || format('{:,.2f}', amount) AS amount_text,
       strftime(business_date, '%b %-d') AS date_text,
       likely_source
FROM identified_exceptions
