WITH calendar AS (
    SELECT first_day + CAST(unnest(range(last_day - first_day + 1)) AS INT) AS as_of_date
    FROM (SELECT min(listing_date) AS first_day, max(as_of_date) AS last_day FROM staged_listings)
),
counted AS (
    SELECT as_of_date, coalesce(size, 0) AS row_count,
        coalesce(size - different, 0) AS surplus_rows,
        count(size) OVER (ORDER BY as_of_date) AS stored_so_far
    FROM calendar
    LEFT JOIN (SELECT as_of_date, count(*) AS size FROM staged_listings GROUP BY ALL)
        USING (as_of_date)
    LEFT JOIN (
        SELECT as_of_date, count(*) AS different
        FROM (SELECT DISTINCT * FROM staged_listings)
        GROUP BY ALL
    ) USING (as_of_date)
)
SELECT as_of_date, row_count, surplus_rows,
    if(row_count > 0, 0, count(*) OVER (PARTITION BY stored_so_far, row_count)) AS gap_days
FROM counted
