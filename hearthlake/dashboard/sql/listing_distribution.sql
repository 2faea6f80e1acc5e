SELECT *,
    total_listings / sum(total_listings) OVER market AS market_share,
    sum(total_listings) OVER (market ORDER BY band_start NULLS LAST)
        / sum(total_listings) OVER market AS cumulative_share
FROM (
    SELECT as_of_date, city, zip_code, floor(price / 50000) * 50000 AS band_start,
        count(*) AS total_listings
    FROM staged_listings
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY as_of_date, city, zip_code)
