SELECT (SELECT min(store_id) FROM store_xref WHERE cafe_location = @lower(location)) AS store_id,
       @us_date(s.business_date) AS business_date,
       @upper(s.shift) AS shift,
       @money(s.card_total) AS card_total,
       @money(s.cash_total) AS cash_total,
       @us_date(s.batch_date) AS batch_date,
       @trim(s.closed_by) AS closed_by
FROM cafe_shifts s
