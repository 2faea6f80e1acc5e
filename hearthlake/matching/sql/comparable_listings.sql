WITH homes AS (
    FROM raw_listings
    WHERE zpid IS NOT NULL AND zipcode IS NOT NULL AND hometype IS NOT NULL
        AND price >= 1000 AND livingarea > 0
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    QUALIFY row_number() OVER (
        PARTITION BY zpid
        ORDER BY as_of_date DESC, price DESC, livingarea DESC,
            latitude DESC, longitude DESC, zipcode DESC, hometype DESC
    ) = 1
),
pairs AS (
    SELECT a.zpid, b.zpid AS comp_zpid, b.price / b.livingarea * a.livingarea AS implied_price,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2
        ))) AS distance_km
    FROM homes AS a
    JOIN homes AS b USING (zipcode, hometype)
    WHERE a.zpid <> b.zpid
)
SELECT zpid, row_number() OVER (PARTITION BY zpid ORDER BY distance_km, comp_zpid) AS comp_rank,
    comp_zpid, distance_km, implied_price
FROM pairs
QUALIFY comp_rank <= 5
