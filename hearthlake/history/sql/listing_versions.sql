WITH sightings AS {{history/sightings}},
starts AS (
    FROM sightings
    WINDOW in_order AS (PARTITION BY zpid ORDER BY as_of_date)
    QUALIFY row_number() OVER in_order = 1
        OR price IS DISTINCT FROM lag(price) OVER in_order
        OR homestatus IS DISTINCT FROM lag(homestatus) OVER in_order
),
versions AS (
    SELECT zpid, row_number() OVER in_order AS version_number, price, homestatus,
        as_of_date AS valid_from, lead(as_of_date) OVER in_order AS valid_to
    FROM starts
    WINDOW in_order AS (PARTITION BY zpid ORDER BY as_of_date)
)
SELECT versions.*, count(*) AS sightings
FROM versions
JOIN sightings USING (zpid)
WHERE as_of_date >= valid_from AND (valid_to IS NULL OR as_of_date < valid_to)
GROUP BY ALL
