WITH prices AS (
    SELECT zpid, as_of_date, min(price) AS price
    FROM raw_listings
    WHERE zpid IS NOT NULL AND price >= 1000
    GROUP BY ALL
)
SELECT *, (previous_low - price) / previous_low AS drop_ratio
FROM (
    SELECT later.*, min(earlier.price) AS previous_low,
        first(earlier.as_of_date ORDER BY earlier.price, earlier.as_of_date) AS previous_low_date
    FROM prices AS later
    JOIN prices AS earlier ON earlier.zpid = later.zpid AND earlier.as_of_date < later.as_of_date
    GROUP BY ALL
)
WHERE 100 * price <= 97 * previous_low
