SELECT CASE grouping(state, region_id) WHEN 0 THEN 'region' WHEN 1 THEN 'state' ELSE 'all' END
        AS grain,
    month_start, state, region_id,
    count(*) AS listing_days, count(DISTINCT zpid) AS listings,
    quantile_disc(price, 0.5) AS median_price
FROM (
    SELECT CAST(date_trunc('month', as_of_date) AS DATE) AS month_start,
        zip_areas.state, region_id, zpid, price
    FROM staged_listings
    LEFT JOIN zip_areas USING (zip_code)
)
GROUP BY month_start, ROLLUP (state, region_id)
