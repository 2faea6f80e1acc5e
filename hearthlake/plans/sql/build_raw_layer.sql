SELECT records.* EXCLUDE (search_id, page_num, record_number)
FROM {{sources/page_scan}} AS records
JOIN {{quality/page_coverage}} AS coverage USING (search_id, as_of_date)
WHERE complete
