FROM {{operators/expand_daily}}
WHERE as_of_date = (SELECT CAST(date_trunc('month', max(as_of_date)) AS DATE) - 1 FROM raw_listings)
