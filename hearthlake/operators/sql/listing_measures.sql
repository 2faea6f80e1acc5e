SELECT as_of_date, city, zip_code, zpid, price,
    as_of_date - listing_date AS days_on_market,
    price / nullif(living_area, 0) AS price_per_square_ft,
    lot_area_value / 43560 AS lot_acres
FROM staged_listings
