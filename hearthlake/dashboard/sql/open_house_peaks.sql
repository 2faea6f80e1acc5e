WITH showings AS (
    SELECT DISTINCT city, zpid, starts_at, ends_at
    FROM {{dashboard/announced_showings}}
    WHERE ends_at > starts_at
),
starts AS (
    SELECT city, starts_at,
        (
            SELECT count(*) FROM showings AS other
            WHERE other.city IS NOT DISTINCT FROM s.city
                AND other.starts_at <= s.starts_at AND s.starts_at < other.ends_at
        ) AS at_once
    FROM showings AS s
)
SELECT city, CAST(starts_at AS DATE) AS showing_day, count(*) AS showings,
    max(at_once) AS peak_showings, first(starts_at ORDER BY at_once DESC, starts_at) AS peak_at
FROM starts
GROUP BY ALL
