SELECT zpid, starts_at, ends_at,
    (epoch_ms(ends_at) - epoch_ms(starts_at)) / 60000 AS duration_minutes, first_seen, last_seen
FROM (
    SELECT zpid, starts_at, CASE WHEN max(ends_at) > starts_at THEN max(ends_at) END AS ends_at,
        min(as_of_date) AS first_seen, max(as_of_date) AS last_seen
    FROM {{dashboard/announced_showings}}
    WHERE starts_at IS NOT NULL
    GROUP BY zpid, starts_at
)
