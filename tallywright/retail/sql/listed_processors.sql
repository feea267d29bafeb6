SELECT code AS processor, @rate(l.contract_fee_rate) AS contract_fee_rate, @int(usual_lag_business_days) AS usual_lag
FROM lookups l
WHERE list_name = 'processor'
