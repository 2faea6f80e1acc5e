SELECT search_id, as_of_date, count(DISTINCT zpid) AS listings,
    count(DISTINCT zpid) FILTER (searches = 1) AS own_listings,
    own_listings / listings AS own_share
FROM (
    SELECT *, count(DISTINCT search_id) OVER (PARTITION BY as_of_date, zpid) AS searches
    FROM {{sources/page_scan}}
    WHERE zpid IS NOT NULL
)
GROUP BY search_id, as_of_date
