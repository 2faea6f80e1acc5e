WITH prices AS (
    SELECT as_of_date, state, zpid, min(price) AS price
    FROM raw_listings
    WHERE zpid IS NOT NULL AND price >= 1000
    GROUP BY ALL
),
steps AS {{operators/capture_calendar}},
ratios AS (
    SELECT later.state, later.as_of_date, later.price / earlier.price AS ratio
    FROM prices AS later
    JOIN steps USING (as_of_date)
    JOIN prices AS earlier
        ON earlier.as_of_date = previous_capture
        AND earlier.zpid = later.zpid AND earlier.state IS NOT DISTINCT FROM later.state
    WHERE ratio BETWEEN 0.5 AND 2
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY state ORDER BY as_of_date) AS price_index
FROM (
    SELECT states.state, steps.as_of_date, count(ratio) AS pairs,
        coalesce(exp(avg(ln(ratio))), 1) AS link_ratio
    FROM (SELECT DISTINCT state FROM prices) AS states
    CROSS JOIN steps
    LEFT JOIN ratios
        ON ratios.as_of_date = steps.as_of_date AND ratios.state IS NOT DISTINCT FROM states.state
    GROUP BY ALL
)
