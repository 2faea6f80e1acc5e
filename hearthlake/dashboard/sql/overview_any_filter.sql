SELECT ['city_zip', 'city', 'zip', 'all'][grouping(city, zip_code) + 1] AS grain,
    as_of_date, city, zip_code,
    count(*) AS total_listings,
    quantile_disc(price, 0.5) AS median_listing_price,
    quantile_disc(as_of_date - listing_date, 0.5) AS median_days_on_market,
    quantile_disc(price / nullif(living_area, 0), 0.5) AS median_price_per_square_ft,
    quantile_disc(lot_area_value / 43560, 0.5) AS avg_lot_size
FROM staged_listings
GROUP BY as_of_date, CUBE (city, zip_code)
