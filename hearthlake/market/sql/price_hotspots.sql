WITH RECURSIVE homes AS (
    SELECT CAST(floor(32 * latitude) AS BIGINT) AS cell_y,
        CAST(floor(32 * longitude) AS BIGINT) AS cell_x, price / livingarea AS rate
    FROM raw_listings
    WHERE zpid IS NOT NULL AND price >= 1000 AND livingarea > 0
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    QUALIFY row_number() OVER (
        PARTITION BY zpid
        ORDER BY as_of_date DESC, price DESC, livingarea DESC, latitude DESC, longitude DESC
    ) = 1
),
hot AS (
    SELECT cell_y, cell_x, count(*) AS listings, quantile_disc(rate, 0.5) AS cell_median
    FROM homes
    GROUP BY ALL
    HAVING cell_median > (SELECT quantile_disc(rate, 0.5) FROM homes)
),
reached AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM hot
    UNION
    SELECT reached.cell_y, reached.cell_x, hot.cell_y, hot.cell_x
    FROM reached
    JOIN hot ON abs(hot.cell_y - y) <= 1 AND abs(hot.cell_x - x) <= 1
)
SELECT hot.*, min(y) AS hotspot_y, first(x ORDER BY y, x) AS hotspot_x, count(*) AS hotspot_cells
FROM hot
JOIN reached USING (cell_y, cell_x)
GROUP BY ALL
