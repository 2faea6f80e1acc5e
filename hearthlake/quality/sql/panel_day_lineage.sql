WITH covered AS (
    SELECT as_of_date AS panel_day, zpid, capture,
        min(capture) OVER (PARTITION BY as_of_date) AS owner_capture
    FROM {{operators/covered_days}}
)
SELECT panel_day, owner_capture, owner_capture - panel_day AS lag_days,
    count(DISTINCT capture) AS covering_captures,
    count(DISTINCT zpid) FILTER (capture = owner_capture) AS listings,
    count(DISTINCT zpid) - listings AS missed_listings
FROM covered
GROUP BY panel_day, owner_capture
