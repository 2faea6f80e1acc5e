-- The listing objects of every valid fetch, refetches included.
SELECT *
FROM (
    SELECT fetch_id, search_id, as_of_date, page_num,
        unnest(props) AS r, generate_subscripts(props, 1) AS record_number
    FROM {{sources/checked_fetches}}
    WHERE reason IS NULL
)
WHERE json_type(r) = 'OBJECT'
