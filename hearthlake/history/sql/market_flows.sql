WITH steps AS (FROM {{operators/capture_calendar}} WHERE previous_capture IS NOT NULL),
stock AS (SELECT DISTINCT as_of_date, zipcode, zpid FROM raw_listings WHERE zpid IS NOT NULL),
earlier AS (
    SELECT steps.*, zipcode, zpid FROM steps JOIN stock ON stock.as_of_date = previous_capture
),
later AS (SELECT steps.*, zipcode, zpid FROM steps JOIN stock USING (as_of_date))
SELECT as_of_date, zipcode,
    count(*) FILTER (part = 'opening') AS opening_stock,
    count(*) FILTER (part = 'added') AS added,
    count(*) FILTER (part = 'removed') AS removed,
    count(*) FILTER (part = 'closing') AS closing_stock,
    closing_stock * (as_of_date - previous_capture) / (7 * nullif(removed, 0)) AS weeks_of_supply
FROM (
    SELECT 'opening' AS part, * FROM earlier
    UNION ALL SELECT 'closing', * FROM later
    UNION ALL SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT FROM later)
)
GROUP BY as_of_date, previous_capture, zipcode
