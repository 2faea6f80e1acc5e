SELECT as_of_date, zip_code, count(*) AS total_listings,
    count(*) FILTER (is_early) AS corrected_rows,
    quantile_disc(price, 0.5) AS median_reported_price,
    quantile_disc(if(is_early, price - price_change, price), 0.5) AS median_corrected_price
FROM (
    SELECT *,
        price IS NOT NULL AND price_change IS NOT NULL
            AND floor(date_price_changed / 86400000) > as_of_date - DATE '1970-01-01' AS is_early
    FROM staged_listings
)
GROUP BY ALL
