WITH steps AS (FROM {{operators/capture_calendar}} WHERE previous_capture IS NOT NULL),
sightings AS {{history/sightings}},
earlier AS (
    SELECT steps.*, zpid, price, homestatus
    FROM steps JOIN sightings ON sightings.as_of_date = previous_capture
),
later AS (FROM steps JOIN sightings USING (as_of_date))
SELECT as_of_date, zpid, previous_capture,
    CASE WHEN earlier.zpid IS NULL THEN 'added' WHEN later.zpid IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    earlier.price AS old_price, later.price AS new_price,
    earlier.homestatus AS old_status, later.homestatus AS new_status
FROM earlier
FULL JOIN later USING (as_of_date, previous_capture, zpid)
WHERE change_kind <> 'changed'
    OR old_price IS DISTINCT FROM new_price OR old_status IS DISTINCT FROM new_status
