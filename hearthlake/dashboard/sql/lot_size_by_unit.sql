WITH lots AS (
    SELECT DISTINCT as_of_date, city, zipcode, zpid, lotareavalue, lotareaunit,
        CASE lower(trim(lotareaunit, ' '))
            WHEN 'acres' THEN lotareavalue WHEN 'sqft' THEN lotareavalue / 43560 END AS acres
    FROM raw_listings
)
SELECT as_of_date, city, zipcode, count(acres) AS sized_lots,
    count(lotareavalue) FILTER (acres IS NULL) AS unknown_unit_lots,
    quantile_disc(acres, 0.5) AS median_acres,
    quantile_disc(lotareavalue / 43560, 0.5) AS median_ignoring_unit
FROM lots
GROUP BY ALL
