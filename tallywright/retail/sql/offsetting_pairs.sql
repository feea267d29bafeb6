-- Every ordered pair of differences that offset each other.
WITH unmatched AS (SELECT * FROM ledger_differences WHERE abs(difference) > 1 AND row_key IS NOT NULL)
SELECT a AS own, b AS other, a.difference + b.difference AS residual,
       list_position([a.business_date <> b.business_date, a.store_id <> b.store_id, true], true) AS preference,
       ['timing', 'wrong_store', 'wrong_department'][preference] AS kind
FROM unmatched a JOIN unmatched b ON abs(a.difference + b.difference) <= 1
WHERE abs(a.business_date - b.business_date) + (a.store_id <> b.store_id)::INTEGER
      + (a.department <> b.department)::INTEGER = 1
