WITH broken AS (
    SELECT DISTINCT zpid, zipcode, latitude, longitude,
        trim(split_part(zipcode, '-', 1), ' ') AS digits
    FROM raw_listings
    ANTI JOIN zip_areas ON zip_code = zipcode
),
proposals AS (
    SELECT *,
        (
            SELECT zip_code FROM zip_areas
            WHERE regexp_full_match(digits, '[0-9]{1,5}') AND zip_code = lpad(digits, 5, '0')
        ) AS from_text,
        (
            SELECT first(zip_code ORDER BY haversine, zip_code)
            FROM (
                SELECT zip_code,
                    sin(radians(z.latitude - b.latitude) / 2) ** 2
                    + cos(radians(b.latitude)) * cos(radians(z.latitude))
                    * sin(radians(z.longitude - b.longitude) / 2) ** 2 AS haversine
                FROM zip_areas AS z
            )
            WHERE haversine <= sin(25 / 6371 / 2) ** 2
                AND abs(b.latitude) <= 90 AND abs(b.longitude) <= 180
        ) AS closest
    FROM broken AS b
)
SELECT zpid, zipcode, latitude, longitude, coalesce(from_text, closest) AS repaired_zip,
    CASE WHEN from_text IS NOT NULL THEN 'text' WHEN closest IS NOT NULL THEN 'nearest'
        ELSE 'none' END AS repaired_by
FROM proposals
