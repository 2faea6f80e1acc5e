SELECT DISTINCT filter_id, as_of_date, zpid, street_address, unit, city, zip_code, home_type,
    home_status, bedrooms, bathrooms, living_area, price,
    as_of_date - listing_date AS days_on_market
FROM {{dashboard/filtered_rows}}
