SELECT search_id, as_of_date, count(*) AS records, count(DISTINCT zpid) AS listings,
    count(DISTINCT zpid) FILTER (pages > 1) AS drifted_listings,
    drifted_listings / nullif(listings, 0) AS drift_share
FROM (
    SELECT *, count(DISTINCT page_num) OVER (PARTITION BY search_id, as_of_date, zpid) AS pages
    FROM {{sources/page_scan}}
)
GROUP BY search_id, as_of_date
