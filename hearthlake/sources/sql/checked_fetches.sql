-- Each fetch once, with the reason why its body is not a listing page, if it is not.
SELECT *,
    CASE
        WHEN regexp_full_match(coalesce(response_body, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN body IS NULL THEN 'not_json'
        WHEN json_type(body, '$.props') IS DISTINCT FROM 'ARRAY' THEN 'no_props'
        WHEN total_pages IS NULL THEN 'no_total_pages'
    END AS reason
FROM (
    SELECT *,
        CASE WHEN json_type(body, '$.totalPages') LIKE '%INT'
            THEN try_cast(body ->> '$.totalPages' AS BIGINT) END AS total_pages,
        json_extract(body, '$.props[*]') AS props,
        len([item FOR item IN props IF json_type(item) = 'OBJECT']) AS records
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(response_body) THEN response_body END AS body
        FROM search_pages
    )
)
