-- The rows of all five checks in one shape.
SELECT 'Sales vs. accounting' AS check_name, match_status, is_exception, week_start, business_date, store_id,
       department, abs(difference) AS amount, [store_id, business_date::VARCHAR, department] AS item,
       CASE match_status WHEN 'timing' THEN 'Accounting (posting date)'
                         WHEN 'wrong_store' THEN 'Accounting (store coding)'
                         WHEN 'wrong_department' THEN 'Accounting (account mapping)'
                         ELSE if(difference > 0, 'Accounting (manual entry)', 'Accounting (missing posting)')
       END AS likely_source
FROM recon_sales_vs_ledger
UNION ALL
SELECT 'Card sales vs. bank', match_status, match_status <> 'matched', week_start, batch_date, store_id,
       if(processor = 'ZELVOPAY', 'Retail & Auto Center', 'Café'),
       if(match_status = 'missing', expected_deposit,
          if(match_status IN ('late', 'unexpected_deposit'), deposit_amount, abs(difference))),
       [processor, store_id, batch_date::VARCHAR], printf('Card processor (%s)', processor)
FROM recon_card_vs_bank
UNION ALL
SELECT 'Cash vs. bank', match_status, match_status <> 'matched', week_start, business_date, store_id,
       'All departments', coalesce(abs(difference), expected_cash, deposit_amount),
       [store_id, business_date::VARCHAR], 'Store cash handling'
FROM recon_cash_vs_bank
UNION ALL
SELECT 'Auto parts vs. inventory', match_status, match_status <> 'matched', week_start, business_date, store_id,
       'Auto Center', amount_at_risk, [wo_number, line_no::VARCHAR],
       if(sku IS NULL, 'Auto center (part number entry)', 'Auto center (parts issue)')
FROM recon_parts_vs_inventory
UNION ALL
SELECT 'Registers vs. product master', match_status, match_status <> 'matched', week_start,
       coalesce(first_date_off_price, week_start), store_id,
       'Retail', if(in_product_master, abs(price_impact), net_sales), [store_id, sku, week_start::VARCHAR],
       if(in_product_master, 'Store registers (price update)', 'Merchandising (item setup)')
FROM recon_product_master
