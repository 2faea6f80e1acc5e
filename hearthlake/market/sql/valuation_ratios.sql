WITH homes AS (
    FROM raw_listings
    WHERE zpid IS NOT NULL AND price >= 1000
    QUALIFY row_number() OVER (
        PARTITION BY zpid
        ORDER BY as_of_date DESC, price DESC, zipcode DESC,
            zestimate DESC, rentzestimate DESC, taxassessedvalue DESC
    ) = 1
)
SELECT zipcode, count(*) AS listings,
    quantile_disc(price / zestimate, 0.5) FILTER (zestimate > 0) AS median_price_to_estimate,
    quantile_disc(price / taxassessedvalue, 0.5) FILTER (taxassessedvalue > 0)
        AS median_price_to_assessed,
    quantile_disc(12 * rentzestimate / price, 0.5) FILTER (rentzestimate > 0) AS median_gross_yield,
    avg(CAST(price > zestimate AS INT)) FILTER (zestimate > 0) AS above_estimate_share
FROM homes
GROUP BY ALL
