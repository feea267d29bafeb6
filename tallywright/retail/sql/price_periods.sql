WITH changes AS (
    SELECT sku, @date(entry.effective_date) AS effective_from, @money(entry.price) AS price
    FROM listed_products, unnest(price_book) WITH ORDINALITY t(entry, entry_no)
    WHERE effective_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, effective_from ORDER BY entry_no DESC) = 1
)
SELECT sku, effective_from,
       (SELECT coalesce(min(n.effective_from) - 1, DATE '9999-12-31')
        FROM changes n WHERE n.sku = c.sku AND n.effective_from > c.effective_from) AS effective_to,
       price
FROM changes c
