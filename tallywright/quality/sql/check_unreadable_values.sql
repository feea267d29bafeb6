WITH typed_columns(table_name, names) AS (
    VALUES ('attendance_daily', ['attendance_date', 'extract_ts']),
           ('students', ['grade_level', 'enrollment_date', 'withdrawal_date']),
           ('encounters', ['patient_age']),
           ('retail_pos_lines', ['register_no', 'txn_ts', 'qty', 'unit_price', 'line_discount', 'line_amount']),
           ('cafe_shifts', ['business_date', 'batch_date', 'card_total', 'cash_total']),
           ('cafe_shifts', ['qty_sold', 'gross_sales']),
           ('auto_work_order_lines', ['closed_at', 'line_no', 'qty', 'amount']),
           ('inventory_movements', ['movement_date', 'qty']),
           ('gl_journal', ['posting_date', 'debit', 'credit']),
           ('bank_transactions', ['post_date', 'amount']),
           ('products', ['unit_cost', 'list_price']),
           ('products', ['effective_date', 'price']),
           ('store_xref', ['sales_tax_rate'])
), dishes AS (
    SELECT unnest(item_sales, recursive := true) FROM cafe_shifts
), price_changes AS (
    SELECT unnest(price_book, recursive := true) FROM products
), cells(table_name, column_name, text, unread) AS (
    SELECT 'attendance_daily', 'attendance_date', attendance_date, @date(attendance_date) IS NULL FROM attendance_daily
    UNION ALL
    SELECT 'attendance_daily', 'extract_ts', extract_ts, @time(extract_ts) IS NULL FROM attendance_daily
    UNION ALL
    SELECT 'students', 'grade_level', grade_level, @int(grade_level) IS NULL
        AND @upper(grade_level) <> 'K' FROM students
    UNION ALL
    SELECT 'students', 'enrollment_date', enrollment_date, @date(enrollment_date) IS NULL FROM students
    UNION ALL
    SELECT 'students', 'withdrawal_date', withdrawal_date, @date(withdrawal_date) IS NULL FROM students
    UNION ALL
    SELECT 'encounters', 'patient_age', patient_age, @int(patient_age) IS NULL FROM encounters
    UNION ALL
    SELECT 'retail_pos_lines', 'register_no', register_no, @int(register_no) IS NULL FROM retail_pos_lines
    UNION ALL
    SELECT 'retail_pos_lines', 'txn_ts', txn_ts, @time(txn_ts) IS NULL FROM retail_pos_lines
    UNION ALL
    SELECT 'retail_pos_lines', 'qty', qty, @int(qty) IS NULL FROM retail_pos_lines
    UNION ALL
    SELECT 'retail_pos_lines', 'unit_price', unit_price, @money(unit_price) IS NULL FROM retail_pos_lines
    UNION ALL
    SELECT 'retail_pos_lines', 'line_discount', line_discount, @money(line_discount) IS NULL FROM retail_pos_lines
    UNION ALL
    SELECT 'retail_pos_lines', 'line_amount', line_amount, @money(line_amount) IS NULL FROM retail_pos_lines
    UNION ALL
    SELECT 'cafe_shifts', 'business_date', business_date, @us_date(business_date) IS NULL FROM cafe_shifts
    UNION ALL
    SELECT 'cafe_shifts', 'batch_date', batch_date, @us_date(batch_date) IS NULL FROM cafe_shifts
    UNION ALL
    SELECT 'cafe_shifts', 'card_total', card_total, @money(card_total) IS NULL FROM cafe_shifts
    UNION ALL
    SELECT 'cafe_shifts', 'cash_total', cash_total, @money(cash_total) IS NULL FROM cafe_shifts
    UNION ALL
    SELECT 'cafe_shifts', 'qty_sold', qty_sold, @int(qty_sold) IS NULL FROM dishes
    UNION ALL
    SELECT 'cafe_shifts', 'gross_sales', gross_sales, @money(gross_sales) IS NULL FROM dishes
    UNION ALL
    SELECT 'auto_work_order_lines', 'closed_at', closed_at, @us_time(closed_at) IS NULL FROM auto_work_order_lines
    UNION ALL
    SELECT 'auto_work_order_lines', 'line_no', line_no, @int(line_no) IS NULL FROM auto_work_order_lines
    UNION ALL
    SELECT 'auto_work_order_lines', 'qty', qty, @int(qty) IS NULL FROM auto_work_order_lines
    UNION ALL
    SELECT 'auto_work_order_lines', 'amount', amount, @currency(amount) IS NULL FROM auto_work_order_lines
    UNION ALL
    SELECT 'inventory_movements', 'movement_date', movement_date, @date(movement_date) IS NULL FROM inventory_movements
    UNION ALL
    SELECT 'inventory_movements', 'qty', qty, @int(qty) IS NULL FROM inventory_movements
    UNION ALL
    SELECT 'gl_journal', 'posting_date', posting_date, @compact_date(posting_date) IS NULL FROM gl_journal
    UNION ALL
    SELECT 'gl_journal', 'debit', debit, @money(debit) IS NULL FROM gl_journal
    UNION ALL
    SELECT 'gl_journal', 'credit', credit, @money(credit) IS NULL FROM gl_journal
    UNION ALL
    SELECT 'bank_transactions', 'post_date', post_date, @date(post_date) IS NULL FROM bank_transactions
    UNION ALL
    SELECT 'bank_transactions', 'amount', amount, @money(amount) IS NULL FROM bank_transactions
    UNION ALL
    SELECT 'products', 'unit_cost', unit_cost, @money(unit_cost) IS NULL FROM products
    UNION ALL
    SELECT 'products', 'list_price', list_price, @money(list_price) IS NULL FROM products
    UNION ALL
    SELECT 'products', 'effective_date', effective_date, @date(effective_date) IS NULL FROM price_changes
    UNION ALL
    SELECT 'products', 'price', price, @money(price) IS NULL FROM price_changes
    UNION ALL
    SELECT 'store_xref', 'sales_tax_rate', sales_tax_rate, @rate(sales_tax_rate) IS NULL FROM store_xref
)
SELECT table_name, column_name,
       count(cells.table_name) AS value_count,
       count(cells.table_name) - count(nullif(@trim(text), '')) AS missing,
       count(*) FILTER (unread AND @trim(text) <> '') AS unreadable,
       min(text) FILTER (unread AND @trim(text) <> '') AS example
FROM (SELECT table_name, unnest(names) AS column_name FROM typed_columns)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
