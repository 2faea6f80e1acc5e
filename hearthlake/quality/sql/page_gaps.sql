WITH missing AS (
    SELECT search_id, as_of_date, total_pages,
        CAST(unnest(string_split(missing_pages, ',')) AS BIGINT) AS page
    FROM {{quality/page_coverage}}
    WHERE NOT complete
),
runs AS (
    SELECT *, page - row_number() OVER (PARTITION BY search_id, as_of_date ORDER BY page) AS run
    FROM missing
)
SELECT search_id, as_of_date, total_pages,
    min(page) AS first_page, max(page) AS last_page, count(*) AS pages_missing
FROM runs
GROUP BY search_id, as_of_date, total_pages, run
