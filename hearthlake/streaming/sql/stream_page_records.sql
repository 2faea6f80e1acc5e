SELECT fetch_id, record_number, search_id, as_of_date, page_num,
    if(json_type(r, '$.zpid') LIKE '%INT', try_cast(r ->> '$.zpid' AS BIGINT), NULL) AS zpid,
    if(json_type(r, '$.city') = 'VARCHAR', r ->> '$.city', NULL) AS city,
    if(json_type(r, '$.zipcode') = 'VARCHAR', r ->> '$.zipcode', NULL) AS zipcode,
    if(json_type(r, '$.price') <> 'VARCHAR', try_cast(r ->> '$.price' AS DOUBLE), NULL) AS price,
    if(json_type(r, '$.daysOnZillow') LIKE '%INT', try_cast(r ->> '$.daysOnZillow' AS BIGINT), NULL)
        AS daysonzillow
FROM {{sources/fetched_records}}
