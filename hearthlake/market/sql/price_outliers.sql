WITH offers AS (
    SELECT DISTINCT zpid, zipcode, hometype, price, livingarea,
        price / livingarea AS price_per_square_ft
    FROM raw_listings
    WHERE zpid IS NOT NULL AND price IS NOT NULL AND livingarea > 0
),
centred AS (
    SELECT *, quantile_disc(price_per_square_ft, 0.5) OVER peers AS group_median
    FROM offers
    WINDOW peers AS (PARTITION BY zipcode, hometype)
    QUALIFY count(*) OVER peers >= 10
)
SELECT *,
    quantile_disc(abs(price_per_square_ft - group_median), 0.5)
        OVER (PARTITION BY zipcode, hometype) AS group_mad,
    (price_per_square_ft - group_median) / group_mad AS score
FROM centred
QUALIFY group_mad > 0 AND abs(price_per_square_ft - group_median) > 5 * group_mad
