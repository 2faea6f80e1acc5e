WITH statuses AS (
    SELECT zpid, as_of_date, coalesce(max(homestatus), 'UNKNOWN') AS status
    FROM raw_listings
    WHERE zpid IS NOT NULL
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_status) AS probability
FROM (
    SELECT earlier.status AS from_status, coalesce(later.status, 'OFF_MARKET') AS to_status,
        count(*) AS moves, count(DISTINCT earlier.zpid) AS listings
    FROM statuses AS earlier
    JOIN {{operators/capture_calendar}} AS steps ON previous_capture = earlier.as_of_date
    LEFT JOIN statuses AS later ON later.as_of_date = steps.as_of_date AND later.zpid = earlier.zpid
    GROUP BY ALL
)
