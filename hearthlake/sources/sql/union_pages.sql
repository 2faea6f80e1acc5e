FROM raw_listings
UNION ALL BY NAME
SELECT * EXCLUDE (record_number) FROM {{sources/page_scan}}
