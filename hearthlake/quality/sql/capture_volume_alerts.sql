WITH counts AS (
    SELECT s.state, d.as_of_date, (
        SELECT count(DISTINCT zpid) FROM raw_listings AS r
        WHERE r.state IS NOT DISTINCT FROM s.state AND r.as_of_date = d.as_of_date
    ) AS listings
    FROM (SELECT DISTINCT state FROM raw_listings) AS s,
        (SELECT DISTINCT as_of_date FROM raw_listings) AS d
)
SELECT *,
    avg(listings) OVER (
        PARTITION BY state ORDER BY as_of_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS usual_listings,
    CASE WHEN listings < 0.75 * usual_listings THEN 'drop'
        WHEN listings > 1.25 * usual_listings THEN 'surge' END AS alert
FROM counts
