FROM {{operators/expand_daily}}
WHERE as_of_date > (SELECT min(as_of_date) FROM staged_listings)
    AND as_of_date < (SELECT max(as_of_date) FROM staged_listings)
    AND as_of_date NOT IN (SELECT as_of_date FROM staged_listings)
