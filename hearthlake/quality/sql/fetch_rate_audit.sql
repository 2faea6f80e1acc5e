SELECT to_timestamp(3600 * floor(second / 3600)) AS hour_start,
    CAST(sum(made) AS BIGINT) AS requests, max(made) AS peak_per_second,
    CAST(sum(made - 1) AS BIGINT) AS over_limit
FROM (
    SELECT floor(epoch(fetched_at)) AS second, count(DISTINCT fetch_id) AS made
    FROM search_pages
    GROUP BY ALL
)
GROUP BY ALL
