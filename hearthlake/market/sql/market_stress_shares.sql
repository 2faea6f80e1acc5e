SELECT as_of_date, city, count(DISTINCT zpid) AS listings,
    count(DISTINCT zpid) FILTER (cut) / listings AS cut_share,
    count(DISTINCT zpid) FILTER (distressed) / listings AS distressed_share,
    count(DISTINCT zpid) FILTER (stale) / listings AS stale_share,
    count(DISTINCT zpid) FILTER (cut OR distressed OR stale) / listings AS any_share
FROM (
    SELECT *, pricechange < 0 AS cut, daysonzillow BETWEEN 90 AND 3650 AS stale,
        listing_sub_type_is_bankowned OR listing_sub_type_is_forauction
            OR ispreforeclosureauction AS distressed
    FROM raw_listings
    WHERE zpid IS NOT NULL
)
GROUP BY as_of_date, city
