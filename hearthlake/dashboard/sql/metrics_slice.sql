WITH panel AS (FROM staged_listings)
SELECT filter_id, m.*
FROM dashboard_filters AS f, {{operators/panel_metrics}} AS m
WHERE (coalesce(trim(f.as_of_date, ' '), '') = '' OR f.as_of_date = CAST(m.as_of_date AS VARCHAR))
    AND (coalesce(trim(f.city, ' '), '') = '' OR f.city = m.city)
    AND (coalesce(trim(f.zip_code, ' '), '') = '' OR f.zip_code = m.zip_code)
