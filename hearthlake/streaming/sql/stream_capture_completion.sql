WITH fetches AS {{sources/checked_fetches}},
moments AS (
    SELECT search_id, as_of_date, moment.fetched_at,
        max(so_far.total_pages) AS total_pages, list(so_far.page_num) AS pages
    FROM fetches AS moment
    JOIN fetches AS so_far USING (search_id, as_of_date)
    WHERE moment.reason IS NULL AND so_far.reason IS NULL AND so_far.fetched_at <= moment.fetched_at
    GROUP BY ALL
),
completions AS (
    SELECT search_id, as_of_date, min(fetched_at) AS completed_at
    FROM moments
    WHERE list_has_all(pages, range(1, total_pages + 1))
    GROUP BY ALL
)
SELECT search_id, as_of_date,
    make_timestamp(epoch_us(min(fetched_at))) AS started_at,
    make_timestamp(epoch_us(min(completed_at))) AS completed_at,
    count(DISTINCT page_num) FILTER (reason IS NULL) AS valid_pages,
    count(reason) AS failed_fetches
FROM fetches
LEFT JOIN completions USING (search_id, as_of_date)
GROUP BY ALL
