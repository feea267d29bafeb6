SELECT (SELECT min(store_id) FROM store_xref WHERE gl_entity = @trim(entity)) AS store_id,
       @compact_date(j.posting_date) AS posting_date,
       @trim(j.account) AS account,
       department,
       @flag(a.is_revenue) IS TRUE AS is_revenue,
       @trim(j.description) AS description,
       @money(j.debit) AS debit,
       @money(j.credit) AS credit,
       @total(@money(j.credit) - @money(j.debit)) AS net_credit,
       @upper(j.source) AS source
FROM gl_journal j
LEFT JOIN lookups a ON a.list_name = 'account' AND a.code = @trim(j.account)
