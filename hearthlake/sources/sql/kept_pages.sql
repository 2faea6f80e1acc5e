-- The latest valid fetch of each page.
SELECT *
FROM {{sources/checked_fetches}}
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY search_id, as_of_date, page_num ORDER BY fetched_at DESC, fetch_id DESC
) = 1
