SELECT zpid, price, homestatus, city, zipcode,
    min(as_of_date) OVER (PARTITION BY zpid) AS first_seen, as_of_date AS last_seen,
    as_of_date = (SELECT max(as_of_date) FROM raw_listings) AS is_active
FROM raw_listings
WHERE zpid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY zpid ORDER BY as_of_date DESC, price DESC, homestatus DESC, city DESC, zipcode DESC
) = 1
