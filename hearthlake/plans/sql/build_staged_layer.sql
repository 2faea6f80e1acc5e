SELECT * EXCLUDE (capture)
FROM {{operators/covered_days}}
WHERE capture NOT IN (SELECT as_of_date FROM staged_listings)
    AND as_of_date NOT IN (SELECT as_of_date FROM staged_listings)
QUALIFY capture = min(capture) OVER (PARTITION BY as_of_date)
