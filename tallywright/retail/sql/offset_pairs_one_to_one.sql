-- Walk down the ordered candidates one at a time, carrying the rows that are already taken.
WITH RECURSIVE candidates AS (
    SELECT *, row_number() OVER (ORDER BY preference, abs(residual), own.business_date, own.store_id, own.department,
                                          other.business_date, other.store_id, other.department) AS step
    FROM offsetting_pairs
    WHERE own.difference < 0
), walk(step, accepted, taken) AS (
    SELECT 0::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT c.step, NOT list_has_any(taken, [own.row_key, other.row_key]) AS free,
           if(free, taken || [own.row_key, other.row_key], taken)
    FROM walk w JOIN candidates c ON c.step = w.step + 1
), partners AS (
    SELECT unnest([own.row_key, other.row_key]) AS row_key, unnest([other, own]) AS partner, kind, residual
    FROM candidates JOIN walk USING (step)
    WHERE accepted
)
SELECT store_id, business_date, department, difference,
       coalesce(kind, 'unexplained') AS explanation,
       partner.store_id AS partner_store, partner.business_date AS partner_date,
       partner.department AS partner_department, @total(residual) AS residual
FROM ledger_differences LEFT JOIN partners USING (row_key)
WHERE abs(difference) > 1 AND row_key IS NOT NULL
