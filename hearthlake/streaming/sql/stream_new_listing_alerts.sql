WITH wanted AS (
    SELECT filter_id,
        CASE WHEN trim(city, ' ') <> '' THEN city END AS wanted_city,
        CASE WHEN trim(zip_code, ' ') <> '' THEN zip_code END AS wanted_zip
    FROM dashboard_filters
)
SELECT filter_id, zpid, as_of_date AS first_matched, price
FROM wanted, raw_listings
WHERE coalesce(wanted_city, wanted_zip) IS NOT NULL
    AND zpid IS NOT NULL AND homestatus = 'FOR_SALE'
    AND (wanted_city IS NULL OR wanted_city = city)
    AND (wanted_zip IS NULL OR wanted_zip = zipcode)
QUALIFY row_number() OVER (PARTITION BY filter_id, zpid ORDER BY as_of_date, price) = 1
