WITH series AS (
    SELECT c.city, d.as_of_date, count(DISTINCT zpid) AS listings,
        count(DISTINCT zpid) FILTER (listing_date = d.as_of_date) AS new_listings
    FROM (SELECT DISTINCT city FROM staged_listings) AS c
    CROSS JOIN (SELECT DISTINCT as_of_date FROM staged_listings) AS d
    LEFT JOIN staged_listings AS s
        ON s.as_of_date = d.as_of_date AND s.city IS NOT DISTINCT FROM c.city
    GROUP BY ALL
)
SELECT *, count(*) OVER period AS stored_days,
    avg(listings) OVER period AS average_listings, max(listings) OVER period AS peak_listings
FROM series
WINDOW period AS (PARTITION BY city ORDER BY as_of_date RANGE INTERVAL 27 DAYS PRECEDING)
