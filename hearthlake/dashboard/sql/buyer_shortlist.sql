WITH homes AS (
    SELECT as_of_date, zpid, region_id, zipcode, price, livingarea
    FROM raw_listings JOIN zip_areas ON zipcode = zip_code
    WHERE zpid IS NOT NULL AND homestatus = 'FOR_SALE' AND price >= 1000 AND livingarea > 0
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, zpid ORDER BY price DESC, livingarea DESC, zipcode DESC
    ) = 1
),
-- The two statements below rate whatever stands under this name.
staged_listings AS (SELECT as_of_date, zpid, zipcode AS zip_code, price FROM homes),
rated AS (
    SELECT homes.*, mean_rating, incidents_per_1000,
        [-price, livingarea, coalesce(mean_rating, -1e300), -coalesce(incidents_per_1000, 1e300)]
            AS merits
    FROM homes
    JOIN {{plans/stage_school_ratings}} USING (as_of_date, zpid)
    JOIN {{plans/market_crime_rates}} USING (as_of_date, zip_code)
)
SELECT * EXCLUDE (merits)
FROM rated AS own
WHERE NOT EXISTS (
    FROM rated AS other
    WHERE other.as_of_date = own.as_of_date AND other.region_id = own.region_id
        AND other.merits[1] >= own.merits[1] AND other.merits[2] >= own.merits[2]
        AND other.merits[3] >= own.merits[3] AND other.merits[4] >= own.merits[4]
        AND other.merits <> own.merits
)
