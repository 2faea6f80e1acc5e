SELECT CAST(date_trunc('week', as_of_date) AS DATE) - 7 * weeks_back AS period_start, zipcode,
    count(*) AS observations, count(DISTINCT zpid) AS listings,
    min(price) AS lowest_price, max(price) AS highest_price, avg(price) AS mean_price
FROM (SELECT DISTINCT as_of_date, zipcode, zpid, price FROM raw_listings WHERE zpid IS NOT NULL),
    (VALUES (0), (1), (2), (3)) AS periods(weeks_back)
GROUP BY ALL
