WITH earlier AS (
    SELECT as_of_date, count(*) AS size, count(DISTINCT zpid) AS listings
    FROM raw_listings
    GROUP BY ALL
),
loaded AS (
    SELECT as_of_date, count(*) AS size, count(DISTINCT zpid) AS listings
    FROM {{plans/build_raw_layer}}
    GROUP BY ALL
)
SELECT as_of_date,
    CASE WHEN loaded.size IS NULL THEN 'kept' WHEN earlier.size IS NULL THEN 'added'
        ELSE 'replaced' END AS outcome,
    coalesce(earlier.size, 0) AS rows_before,
    coalesce(loaded.size, earlier.size) AS rows_after,
    coalesce(loaded.listings, earlier.listings) AS listings_after
FROM earlier
FULL JOIN loaded USING (as_of_date)
