WITH mended AS (
    SELECT r.* REPLACE (
        canonical_city AS city,
        if(repaired_by IS NULL, r.zipcode, repaired_zip) AS zipcode,
        if(price >= 1000, price, NULL) AS price,
        lotareavalue * CASE lower(trim(lotareaunit, ' ')) WHEN 'acres' THEN 43560 WHEN 'sqft' THEN 1
            END AS lotareavalue
    )
    FROM raw_listings AS r
    LEFT JOIN {{quality/canonical_city_names}} AS c
        ON c.state IS NOT DISTINCT FROM r.state AND c.city = r.city
    LEFT JOIN {{quality/repair_zip_codes}} AS z
        ON z.zpid IS NOT DISTINCT FROM r.zpid AND z.zipcode IS NOT DISTINCT FROM r.zipcode
        AND z.latitude IS NOT DISTINCT FROM r.latitude
        AND z.longitude IS NOT DISTINCT FROM r.longitude
    WHERE daysonzillow BETWEEN 0 AND 3650
),
cleaned AS (
    FROM mended
    QUALIFY zpid IS NULL OR row_number() OVER (
        PARTITION BY zpid, as_of_date
        ORDER BY price DESC, daysonzillow DESC, livingarea DESC, lotareavalue DESC, city DESC,
            zipcode DESC
    ) = 1
)
FROM (
    WITH raw_listings AS (FROM cleaned)
    FROM {{operators/market_metrics}}
)
