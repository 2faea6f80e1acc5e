-- The market metrics of a relation called panel, which the enclosing statement defines.
SELECT as_of_date, city, zip_code,
    count(*) AS total_listings,
    quantile_disc(price, 0.5) AS median_listing_price,
    quantile_disc(as_of_date - listing_date, 0.5) AS median_days_on_market,
    quantile_disc(price / nullif(living_area, 0), 0.5) AS median_price_per_square_ft,
    quantile_disc(lot_area_value / 43560, 0.5) AS avg_lot_size
FROM panel
GROUP BY ALL
