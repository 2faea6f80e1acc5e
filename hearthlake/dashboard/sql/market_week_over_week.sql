WITH markets AS (
    SELECT as_of_date, zip_code, count(*) AS total_listings,
        quantile_disc(price, 0.5) AS median_price
    FROM staged_listings
    GROUP BY ALL
)
SELECT m.*,
    CASE WHEN m.as_of_date - 7 IN (SELECT as_of_date FROM markets)
        THEN coalesce(earlier.total_listings, 0) END AS listings_week_ago,
    earlier.median_price AS price_week_ago,
    m.median_price / nullif(earlier.median_price, 0) AS price_ratio,
    CASE WHEN m.median_price IS NOT NULL
        THEN rank() OVER (PARTITION BY m.as_of_date ORDER BY m.median_price DESC) END AS price_rank
FROM markets AS m
LEFT JOIN markets AS earlier
    ON earlier.as_of_date = m.as_of_date - 7 AND earlier.zip_code IS NOT DISTINCT FROM m.zip_code
