WITH homes AS (
    FROM raw_listings
    WHERE zpid IS NOT NULL AND price >= 1000 AND livingarea > 0
    QUALIFY row_number() OVER (
        PARTITION BY zpid
        ORDER BY as_of_date DESC, price DESC, livingarea DESC, city DESC, hometype DESC
    ) = 1
)
SELECT city, hometype, count(*) AS listings,
    regr_slope(ln(price), ln(livingarea / 1500)) AS elasticity,
    exp(regr_intercept(ln(price), ln(livingarea / 1500))) AS typical_price
FROM homes
GROUP BY city, hometype
HAVING count(*) >= 10 AND count(DISTINCT livingarea) > 1
