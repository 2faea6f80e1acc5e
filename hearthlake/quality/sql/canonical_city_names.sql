SELECT *,
    first_value(city) OVER (
        PARTITION BY state, regexp_replace(lower(trim(city, ' ')), ' +', ' ', 'g')
        ORDER BY listings DESC, city
    ) AS canonical_city
FROM (
    SELECT state, city, count(DISTINCT zpid) AS listings
    FROM raw_listings
    WHERE trim(city, ' ') <> ''
    GROUP BY ALL
)
