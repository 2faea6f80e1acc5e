WITH stored AS (
    SELECT 'raw' AS layer, as_of_date, count(*) AS size FROM raw_listings GROUP BY as_of_date
    UNION ALL
    SELECT 'staged', as_of_date, count(*) FROM staged_listings GROUP BY as_of_date
),
listed AS (
    SELECT layer, as_of_date, count(*) AS entries
    FROM {{quality/listing_entries}}
    WHERE layer IN ('raw', 'staged')
    GROUP BY ALL
)
SELECT layer, as_of_date, coalesce(size, 0) AS data_rows, coalesce(entries, 0) AS catalog_entries,
    CASE WHEN entries IS NULL THEN 'unregistered' WHEN size IS NULL THEN 'dangling'
        WHEN entries > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM stored
FULL JOIN listed USING (layer, as_of_date)
