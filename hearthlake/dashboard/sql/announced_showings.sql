-- Each entry of the showing lists, with times outside the years 1970 to 2099 as null.
SELECT zpid, city, as_of_date,
    epoch_ms(CASE WHEN entry.open_house_start BETWEEN 0 AND 4102444799999
        THEN entry.open_house_start END) AS starts_at,
    epoch_ms(CASE WHEN entry.open_house_end BETWEEN 0 AND 4102444799999
        THEN entry.open_house_end END) AS ends_at
FROM (
    SELECT zpid, city, as_of_date, unnest(open_house_info_open_house_showing) AS entry
    FROM raw_listings
    WHERE zpid IS NOT NULL
)
