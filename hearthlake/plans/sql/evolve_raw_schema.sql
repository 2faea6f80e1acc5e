WITH RECURSIVE records AS {{sources/kept_records}},
nodes AS (
    SELECT as_of_date, CAST(NULL AS VARCHAR) AS column_name, r AS node FROM records
    UNION ALL
    SELECT as_of_date, concat_ws('_', column_name, lower(key)),
        json_extract(node, '/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM nodes, unnest(list_distinct(json_keys(node))) AS members(key)
    WHERE json_type(node) = 'OBJECT'
),
filled AS (
    SELECT as_of_date, column_name, count(*) AS filled_rows
    FROM nodes
    WHERE json_type(node) NOT IN ('OBJECT', 'NULL')
        AND column_name NOT IN (SELECT column_name FROM (DESCRIBE raw_listings))
    GROUP BY ALL
)
SELECT as_of_date, column_name, added_on, total_rows, coalesce(filled_rows, 0) AS filled_rows
FROM (SELECT as_of_date, count(*) AS total_rows FROM records GROUP BY ALL)
CROSS JOIN (SELECT column_name, min(as_of_date) AS added_on FROM filled GROUP BY ALL)
LEFT JOIN filled USING (as_of_date, column_name)
