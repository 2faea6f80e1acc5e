WITH RECURSIVE nodes AS (
    SELECT as_of_date, CAST(NULL AS VARCHAR) AS field_name, r AS node
    FROM {{sources/fetched_records}}
    UNION ALL
    SELECT as_of_date, concat_ws('_', field_name, lower(key)),
        json_extract(node, '/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM nodes, unnest(list_distinct(json_keys(node))) AS members(key)
    WHERE json_type(node) = 'OBJECT'
)
SELECT field_name,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_kind,
    count(*) AS occurrences, min(as_of_date) AS first_seen, max(as_of_date) AS last_seen,
    field_name IN (
        SELECT column_name FROM (DESCRIBE raw_listings) WHERE column_name <> 'as_of_date'
    ) AS declared
FROM nodes
WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
GROUP BY field_name, json_kind
