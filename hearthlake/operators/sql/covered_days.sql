-- Each conformed row on every day it covers, before any capture owns a day.
SELECT * REPLACE (listing_date + CAST(unnest(range(days_on_zillow + 1)) AS INT) AS as_of_date),
    conformed.as_of_date AS capture
FROM {{plans/conform_captures}} AS conformed
WHERE listing_date IS NOT NULL
