SELECT layer, as_of_date, count(*) AS row_count,
    count(DISTINCT zpid) AS listings, count(DISTINCT city) AS cities,
    min(price) AS lowest_price, max(price) AS highest_price, avg(price) AS mean_price
FROM (
    SELECT 'raw' AS layer, as_of_date, zpid, city, price FROM raw_listings
    UNION ALL
    SELECT 'staged', as_of_date, zpid, city, price FROM staged_listings
)
GROUP BY ALL
