WITH offers AS (
    SELECT *, price / living_area AS price_per_square_ft
    FROM staged_listings
    WHERE zpid IS NOT NULL AND home_status = 'FOR_SALE'
        AND bedrooms >= 3 AND price >= 1000 AND living_area > 0
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, city, zpid ORDER BY price / living_area, price
    ) = 1
)
SELECT as_of_date, city,
    row_number() OVER (PARTITION BY as_of_date, city ORDER BY price_per_square_ft, zpid)
        AS value_rank,
    zpid, price, living_area, price_per_square_ft
FROM offers
QUALIFY value_rank <= 5
