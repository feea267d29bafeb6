SELECT e.*, city AS counterpart_city
FROM exception_ledger e
LEFT JOIN recon_sales_vs_ledger r
  ON e.exception_type = 'wrong_store' AND r.store_id = e.store_id AND r.business_date = e.business_date
 AND r.department = e.department
LEFT JOIN store_xref x ON x.store_id = r.counterpart_store
