SELECT zpid, CAST(epoch_ms(datepricechanged) AS DATE) AS changed_on, as_of_date AS first_reported,
    price - pricechange AS old_price, price AS new_price, pricechange AS price_change,
    pricechange / nullif(old_price, 0) AS change_ratio,
    try_cast(replace(regexp_extract(pricereduction, '^\$([0-9][0-9,]*)', 1), ',', '') AS DOUBLE)
        AS advertised_cut
FROM raw_listings
WHERE zpid IS NOT NULL AND pricechange <> 0 AND datepricechanged BETWEEN 0 AND 4102444799999
QUALIFY row_number() OVER (
    PARTITION BY zpid, changed_on
    ORDER BY as_of_date, price DESC, pricechange DESC, pricereduction DESC
) = 1
