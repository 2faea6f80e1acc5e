WITH conformed AS {{plans/conform_captures}},
calendar AS (
    SELECT first_day + CAST(unnest(range(last_day - first_day + 1)) AS INT) AS calendar_day
    FROM (SELECT min(listing_date) AS first_day, max(as_of_date) AS last_day FROM conformed)
),
stays AS (
    SELECT min(listing_date) AS started_on
    FROM conformed
    WHERE zpid IS NOT NULL AND listing_date IS NOT NULL
    GROUP BY zpid, as_of_date
    QUALIFY (started_on > lag(as_of_date) OVER (PARTITION BY zpid ORDER BY as_of_date)) IS NOT FALSE
)
SELECT calendar_day AS as_of_date,
    calendar_day IN (SELECT raw_listings.as_of_date FROM raw_listings) AS is_capture_day,
    (SELECT count(*) FROM stays WHERE started_on = calendar_day) AS new_listings
FROM calendar
