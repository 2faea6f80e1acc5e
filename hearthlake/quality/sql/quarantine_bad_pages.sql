SELECT fetch_id, search_id, as_of_date, page_num, reason,
    bool_or(reason IS NULL) OVER (PARTITION BY search_id, as_of_date, page_num) AS recovered
FROM {{sources/checked_fetches}}
QUALIFY reason IS NOT NULL
