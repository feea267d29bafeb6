SELECT * EXCLUDE (card_merchant_id, cafe_merchant_id, sales_tax_rate) FROM store_xref
