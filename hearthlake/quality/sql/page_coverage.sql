WITH kept AS (
    SELECT search_id, as_of_date, max(total_pages) AS total_pages, list(page_num) AS present,
        sum(records) AS records
    FROM {{sources/kept_pages}}
    GROUP BY ALL
)
SELECT search_id, as_of_date, fetches, total_pages,
    coalesce(len(present), 0) AS pages_present,
    CASE WHEN present IS NULL THEN '1' ELSE coalesce(array_to_string(
        [page FOR page IN range(1, total_pages + 1) IF NOT list_contains(present, page)], ','
    ), '') END AS missing_pages,
    CAST(coalesce(records, 0) AS BIGINT) AS records,
    missing_pages = '' AS complete
FROM (
    SELECT search_id, as_of_date, count(DISTINCT fetch_id) AS fetches FROM search_pages GROUP BY ALL
)
LEFT JOIN kept USING (search_id, as_of_date)
