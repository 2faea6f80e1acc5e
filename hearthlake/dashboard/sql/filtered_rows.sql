-- The panel rows that each saved filter selects, where a blank day means the latest.
SELECT filter_id, s.*
FROM dashboard_filters AS f
JOIN staged_listings AS s
    ON CAST(s.as_of_date AS VARCHAR) = if(
        coalesce(trim(f.as_of_date, ' '), '') = '',
        (SELECT CAST(max(as_of_date) AS VARCHAR) FROM staged_listings),
        f.as_of_date
    )
WHERE (coalesce(trim(f.city, ' '), '') = '' OR f.city = s.city)
    AND (coalesce(trim(f.zip_code, ' '), '') = '' OR f.zip_code = s.zip_code)
