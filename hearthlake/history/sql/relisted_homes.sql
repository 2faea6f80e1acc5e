WITH sightings AS (
    FROM raw_listings
    WHERE zpid IS NOT NULL AND daysonzillow BETWEEN 0 AND 3650
    QUALIFY row_number() OVER (
        PARTITION BY zpid, as_of_date ORDER BY daysonzillow DESC, price DESC
    ) = 1
)
SELECT zpid, as_of_date, as_of_date - CAST(daysonzillow AS INT) AS relisted_on,
    lag(as_of_date) OVER in_order AS previous_seen,
    lag(daysonzillow) OVER in_order AS previous_age,
    relisted_on - previous_seen AS days_off_market,
    lag(price) OVER in_order AS old_price, price AS new_price
FROM sightings
WINDOW in_order AS (PARTITION BY zpid ORDER BY as_of_date)
QUALIFY relisted_on > previous_seen
