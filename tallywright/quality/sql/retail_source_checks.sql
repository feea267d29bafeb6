WITH account AS (
    SELECT code FROM lookups WHERE list_name = 'account'
), processor AS (
    SELECT code FROM lookups WHERE list_name = 'processor'
), padded_products AS (
    SELECT * REPLACE (@sku(sku) AS sku) FROM products
), price_book AS (
    SELECT sku, @date(entry.effective_date) AS effective_date FROM padded_products p, unnest(p.price_book) t(entry)
), auto_part_xref AS (
    SELECT @key(entry.vendor_part_no) AS part_key FROM padded_products p, unnest(p.auto_part_xref) t(entry)
), results(rule, target, rows_checked, failures) AS (
    SELECT 'unique', 'store_xref.store_id', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM store_xref GROUP BY store_id HAVING count(store_id) > 1))
    FROM store_xref
    UNION ALL
    SELECT 'not_null', 'store_xref.store_id', count(*), count(*) - count(store_id) FROM store_xref
    UNION ALL
    SELECT 'unique', 'store_xref.retail_store_no', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM store_xref GROUP BY retail_store_no HAVING count(retail_store_no) > 1))
    FROM store_xref
    UNION ALL
    SELECT 'not_null', 'store_xref.retail_store_no', count(*),
        count(*) - count(retail_store_no)
    FROM store_xref
    UNION ALL
    SELECT 'unique', 'store_xref.cafe_location', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM store_xref GROUP BY cafe_location HAVING count(cafe_location) > 1))
    FROM store_xref
    UNION ALL
    SELECT 'not_null', 'store_xref.cafe_location', count(*), count(*) - count(cafe_location) FROM store_xref
    UNION ALL
    SELECT 'unique', 'store_xref.auto_shop_code', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM store_xref GROUP BY auto_shop_code HAVING count(auto_shop_code) > 1))
    FROM store_xref
    UNION ALL
    SELECT 'not_null', 'store_xref.auto_shop_code', count(*), count(*) - count(auto_shop_code) FROM store_xref
    UNION ALL
    SELECT 'unique', 'store_xref.gl_entity', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM store_xref GROUP BY gl_entity HAVING count(gl_entity) > 1))
    FROM store_xref
    UNION ALL
    SELECT 'not_null', 'store_xref.gl_entity', count(*), count(*) - count(gl_entity) FROM store_xref
    UNION ALL
    SELECT 'unique', 'account.code', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM account GROUP BY code HAVING count(code) > 1))
    FROM account
    UNION ALL
    SELECT 'not_null', 'account.code', count(*), count(*) - count(code) FROM account
    UNION ALL
    SELECT 'unique', 'processor.code', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM processor GROUP BY code HAVING count(code) > 1))
    FROM processor
    UNION ALL
    SELECT 'not_null', 'processor.code', count(*), count(*) - count(code) FROM processor
    UNION ALL
    SELECT 'unique', 'products.sku', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM padded_products GROUP BY sku HAVING count(sku) > 1))
    FROM padded_products
    UNION ALL
    SELECT 'not_null', 'products.sku', count(*), count(*) - count(sku) FROM padded_products
    UNION ALL
    SELECT 'unique', 'auto_part_xref.part_key', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM auto_part_xref GROUP BY part_key HAVING count(part_key) > 1))
    FROM auto_part_xref
    UNION ALL
    SELECT 'not_null', 'auto_part_xref.part_key', count(*), count(*) - count(part_key) FROM auto_part_xref
    UNION ALL
    SELECT 'unique', 'bank_lines_parse.bank_line_id', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM bank_lines_parse GROUP BY bank_line_id HAVING count(bank_line_id) > 1))
    FROM bank_lines_parse
    UNION ALL
    SELECT 'not_null', 'bank_lines_parse.bank_line_id', count(*),
        count(*) - count(bank_line_id)
    FROM bank_lines_parse
    UNION ALL
    SELECT 'not_null', 'register_lines_clean.store_id', count(*),
        count(*) - count(store_id)
    FROM register_lines_clean
    UNION ALL
    SELECT 'not_null', 'cafe_sales_clean.store_id', count(*), count(*) - count(store_id) FROM cafe_sales_clean
    UNION ALL
    SELECT 'not_null', 'cafe_sales_clean.food_cost_pct', count(*),
        count(*) - count(food_cost_pct)
    FROM cafe_sales_clean
    UNION ALL
    SELECT 'not_null', 'cafe_tenders_clean.store_id', count(*),
        count(*) - count(store_id)
    FROM cafe_tenders_clean
    UNION ALL
    SELECT 'not_null', 'work_order_lines_clean.store_id', count(*),
        count(*) - count(store_id)
    FROM work_order_lines_clean
    UNION ALL
    SELECT 'not_null', 'work_order_lines_clean.closed_at', count(*),
        count(*) - count(closed_at)
    FROM work_order_lines_clean
    UNION ALL
    SELECT 'not_null', 'inventory_movements_clean.store_id', count(*),
        count(*) - count(store_id)
    FROM inventory_movements_clean
    UNION ALL
    SELECT 'not_null', 'journal_lines_clean.store_id', count(*),
        count(*) - count(store_id)
    FROM journal_lines_clean
    UNION ALL
    SELECT 'accepted', 'register_lines_clean.tender_type', count(*),
        count(DISTINCT tender_type) FILTER (tender_type NOT IN ('CARD', 'CASH'))
    FROM register_lines_clean
    UNION ALL
    SELECT 'accepted', 'work_order_lines_clean.line_type', count(*),
        count(DISTINCT line_type) FILTER (line_type NOT IN ('PART', 'LABOR', 'FEE'))
    FROM work_order_lines_clean
    UNION ALL
    SELECT 'parent', 'journal_lines_clean.account', count(*),
        count(account) FILTER (account NOT IN (SELECT code FROM account))
    FROM journal_lines_clean
    UNION ALL
    SELECT 'grain', 'price_book', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM price_book
                               GROUP BY sku, effective_date HAVING count(*) > 1))
    FROM price_book
    UNION ALL
    SELECT 'grain', 'cafe_tenders_clean', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM cafe_tenders_clean
                               GROUP BY store_id, business_date, shift HAVING count(*) > 1))
    FROM cafe_tenders_clean
    UNION ALL
    SELECT 'grain', 'work_order_lines_clean', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM work_order_lines_clean
                               GROUP BY wo_number, line_no HAVING count(*) > 1))
    FROM work_order_lines_clean
    UNION ALL
    SELECT 'identified', 'bank_lines_parse', count(*),
        (SELECT count(*) FROM check_deposits_identified)
    FROM bank_lines_parse
)
SELECT *, failures = 0 AS passed FROM results
