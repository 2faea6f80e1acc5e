-- The listing objects of the kept pages.
SELECT *
FROM (
    SELECT search_id, as_of_date, page_num,
        unnest(props) AS r, generate_subscripts(props, 1) AS record_number
    FROM {{sources/kept_pages}}
)
WHERE json_type(r) = 'OBJECT'
