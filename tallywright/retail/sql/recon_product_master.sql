SELECT store_id, sku, @monday(business_date) AS week_start,
       max(item_description) AS item_description,
       in_product_master,
       sum(qty)::BIGINT AS units,
       @total(sum(line_amount)) AS net_sales,
       sum(if(off_price, qty, NULL))::BIGINT AS units_off_price,
       min(if(off_price, business_date, NULL)) AS first_date_off_price,
       max(if(off_price, business_date, NULL)) AS last_date_off_price,
       max(if(off_price, unit_price, NULL)) AS price_charged,
       max(if(off_price, price, NULL)) AS book_price,
       @total(sum(coalesce(impact, 0))) AS price_impact,
       if(in_product_master, if(bool_or(off_price), 'price_mismatch', 'matched'), 'not_in_master') AS match_status
FROM priced_register_lines
GROUP BY store_id, sku, week_start, in_product_master
