-- Each capture day with the one before it.
SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS previous_capture
FROM (SELECT DISTINCT as_of_date FROM raw_listings)
