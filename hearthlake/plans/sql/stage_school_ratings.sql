WITH in_force AS (
    SELECT as_of_date, zip_code, rating
    FROM (SELECT DISTINCT as_of_date FROM staged_listings)
    JOIN school_ratings ON published_on <= as_of_date
    WHERE rating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, school_id ORDER BY published_on DESC, rating DESC, zip_code DESC
    ) = 1
)
SELECT as_of_date, zpid, zip_code,
    count(rating) AS rated_schools, avg(rating) AS mean_rating, max(rating) AS best_rating
FROM (SELECT DISTINCT as_of_date, zpid, zip_code FROM staged_listings)
LEFT JOIN in_force USING (as_of_date, zip_code)
GROUP BY ALL
