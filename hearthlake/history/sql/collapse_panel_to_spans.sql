SELECT zpid, price, home_status,
    min(as_of_date) AS first_day, max(as_of_date) AS last_day, count(*) AS day_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY zpid, price, home_status ORDER BY as_of_date) AS nth
    FROM (SELECT DISTINCT zpid, price, home_status, as_of_date FROM staged_listings)
    WHERE zpid IS NOT NULL
)
GROUP BY zpid, price, home_status, as_of_date - CAST(nth AS INT)
