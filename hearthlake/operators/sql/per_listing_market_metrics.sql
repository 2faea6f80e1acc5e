WITH sightings AS (
    SELECT zpid, city, zipcode AS zip_code, price, livingarea AS living_area,
        lotareavalue AS lot_area_value, as_of_date AS capture,
        as_of_date - CAST(daysonzillow AS INT) AS listing_date
    FROM raw_listings
    WHERE zpid IS NOT NULL AND daysonzillow BETWEEN 0 AND 3650
    QUALIFY row_number() OVER (
        PARTITION BY zpid, as_of_date
        ORDER BY price DESC, daysonzillow DESC, livingarea DESC, lotareavalue DESC, city DESC,
            zipcode DESC
    ) = 1
),
covered AS (
    SELECT *, listing_date + CAST(unnest(range(capture - listing_date + 1)) AS INT) AS as_of_date
    FROM (SELECT *, lag(capture) OVER (PARTITION BY zpid ORDER BY capture) AS seen FROM sightings)
),
panel AS (
    FROM covered WHERE seen IS NULL OR as_of_date > seen
    UNION ALL BY NAME
    FROM {{operators/expand_daily}} WHERE zpid IS NULL
)
FROM {{operators/panel_metrics}}
