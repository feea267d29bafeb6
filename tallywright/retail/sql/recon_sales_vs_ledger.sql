WITH likeliest AS (
    SELECT own.row_key, kind, other
    FROM offsetting_pairs
    QUALIFY row_number() OVER (
        PARTITION BY own.row_key ORDER BY preference, other.business_date, other.store_id, other.department) = 1
)
SELECT d.* EXCLUDE (row_key),
       coalesce(kind, if(abs(difference) > 1, 'unexplained', 'matched')) AS match_status,
       if(kind IS NULL, abs(difference) > 1, difference < 0) AS is_exception,
       other.business_date AS counterpart_date,
       other.store_id AS counterpart_store,
       other.department AS counterpart_department
FROM ledger_differences d LEFT JOIN likeliest l ON l.row_key = d.row_key
