WITH homes AS (
    FROM raw_listings
    WHERE zpid IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    QUALIFY row_number() OVER (
        PARTITION BY zpid ORDER BY as_of_date DESC, price DESC, latitude DESC, longitude DESC
    ) = 1
)
SELECT CAST(zoom AS BIGINT) AS cells_per_degree,
    CAST(floor(latitude * zoom) AS BIGINT) AS cell_y,
    CAST(floor(longitude * zoom) AS BIGINT) AS cell_x,
    count(*) AS listings, quantile_disc(price, 0.5) AS median_price
FROM homes, (VALUES (2), (8), (32)) AS levels(zoom)
GROUP BY ALL
