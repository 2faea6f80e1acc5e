-- Each listing's greatest row by price and status in each capture.
SELECT zpid, as_of_date, price, homestatus
FROM raw_listings
WHERE zpid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zpid, as_of_date ORDER BY price DESC, homestatus DESC) = 1
