WITH strays(table_name, column_name, code) AS (
    SELECT 'attendance_daily', 'student_id', student_id::VARCHAR
    FROM attendance_daily ANTI JOIN students USING (student_id)
    UNION ALL
    SELECT 'students', 'school_code', school_code
    FROM student_roster_clean ANTI JOIN school_dimension USING (school_code)
    UNION ALL
    SELECT 'encounters', 'facility_id', facility_id
    FROM encounter_label_rows ANTI JOIN facility_dimension USING (facility_id)
    UNION ALL
    SELECT 'retail_pos_lines', 'store_no', @trim(store_no)
    FROM retail_pos_lines ANTI JOIN store_xref ON retail_store_no = @trim(store_no)
    UNION ALL
    SELECT 'retail_pos_lines', 'sku', sku FROM register_lines_clean WHERE NOT in_product_master
    UNION ALL
    SELECT 'cafe_shifts', 'location', @lower(location)
    FROM cafe_shifts ANTI JOIN store_xref ON cafe_location = @lower(location)
    UNION ALL
    SELECT 'cafe_shifts', 'item_code', item_code
    FROM cafe_sales_clean ANTI JOIN lookups ON list_name = 'menu' AND code = item_code
    UNION ALL
    SELECT 'auto_work_order_lines', 'shop_code', @trim(shop_code)
    FROM auto_work_order_lines ANTI JOIN store_xref ON auto_shop_code = @trim(shop_code)
    UNION ALL
    SELECT 'inventory_movements', 'location', @trim(location)
    FROM inventory_movements ANTI JOIN store_xref ON retail_store_no = @trim(location)
    UNION ALL
    SELECT 'gl_journal', 'entity', @trim(entity) FROM gl_journal ANTI JOIN store_xref ON gl_entity = @trim(entity)
    UNION ALL
    SELECT 'gl_journal', 'account', account
    FROM journal_lines_clean ANTI JOIN lookups ON list_name = 'account' AND code = account
)
SELECT table_name, column_name, code, count(*) AS row_count FROM strays WHERE code IS NOT NULL GROUP BY ALL
