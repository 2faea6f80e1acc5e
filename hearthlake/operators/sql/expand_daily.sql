SELECT * EXCLUDE (capture)
FROM {{operators/covered_days}}
QUALIFY capture = min(capture) OVER (PARTITION BY as_of_date)
