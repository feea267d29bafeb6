SELECT @key(entry.vendor_part_no) AS part_key, @sku(p.sku) AS sku, @trim(entry.vendor_part_no) AS vendor_part_no
FROM products p, unnest(auto_part_xref) WITH ORDINALITY t(entry, entry_no)
QUALIFY row_number() OVER (PARTITION BY part_key ORDER BY p.sku, entry_no) = 1
