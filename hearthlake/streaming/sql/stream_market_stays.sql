WITH sightings AS (
    SELECT *, as_of_date - lag(as_of_date) OVER (PARTITION BY zpid ORDER BY as_of_date) AS absence
    FROM (SELECT DISTINCT zpid, as_of_date FROM raw_listings WHERE zpid IS NOT NULL)
)
SELECT zpid, min(as_of_date) AS first_seen, max(as_of_date) AS last_seen, count(*) AS sightings,
    (SELECT max(as_of_date) FROM raw_listings) - max(as_of_date) > 14 AS is_closed
FROM (
    SELECT *, count(*) FILTER (absence > 14) OVER (PARTITION BY zpid ORDER BY as_of_date) AS stay
    FROM sightings
)
GROUP BY zpid, stay
