SELECT zpid, as_of_date, r.city, zipcode, region_id, r.latitude, r.longitude, price
FROM raw_listings AS r
JOIN zip_areas ON zip_code = zipcode
WHERE region_id IN (2399, 2905, 2583)
    AND r.latitude BETWEEN 40.216172776295814e0 AND 41.86092787686419e0
    AND r.longitude BETWEEN -82.14587411328125e0 AND -79.45971688671875e0
