SELECT @sku(item_no) AS sku,
       (SELECT min(store_id) FROM store_xref WHERE retail_store_no = @trim(location)) AS store_id,
       @upper(m.movement_type) AS movement_type,
       @date(m.movement_date) AS movement_date,
       @int(m.qty) AS qty,
       @trim(m.reference) AS reference
FROM inventory_movements m
