WITH checked AS (
    SELECT as_of_date,
        zpid IS NULL AS zpid,
        coalesce(daysonzillow NOT BETWEEN 0 AND 3650, true) AS age,
        coalesce(price <= 0, true) AS price,
        coalesce(livingarea <= 0, false) AS area,
        coalesce(trim(city, ' ') = '', true) AS city,
        coalesce(NOT regexp_full_match(zipcode, '[0-9]{5}'), true) AS zip,
        latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180
            OR (latitude = 0 AND longitude = 0) AS "position"
    FROM raw_listings
)
SELECT as_of_date, rule_name, count(*) FILTER (failed) AS failed_rows, count(*) AS total_rows
FROM (SELECT *, zpid OR age OR price OR area OR city OR zip OR "position" AS "any" FROM checked)
UNPIVOT (failed FOR rule_name IN (zpid, age, price, area, city, zip, "position", "any"))
GROUP BY ALL
