WITH listings AS (
    SELECT * EXCLUDE (lotareaunit, open_house_info_open_house_showing),
        list_distinct(list(
            CASE lower(trim(lotareaunit, ' ')) WHEN 'acres' THEN 43560 WHEN 'sqft' THEN 1 END
        )) AS unit_sizes
    FROM raw_listings
    WHERE daysonzillow BETWEEN 0 AND 3650
    GROUP BY ALL
),
covered AS (
    SELECT city, zipcode AS zip_code, price, livingarea AS living_area,
        CASE WHEN len(unit_sizes) = 1 THEN lotareavalue * unit_sizes[1] END AS lot_area_value,
        listings.as_of_date AS capture,
        capture - CAST(daysonzillow AS INT) AS listing_date,
        capture - CAST(unnest(range(daysonzillow + 1)) AS INT) AS as_of_date
    FROM listings
),
panel AS (FROM covered QUALIFY capture = min(capture) OVER (PARTITION BY as_of_date))
FROM {{operators/panel_metrics}}
