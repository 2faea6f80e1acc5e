SELECT as_of_date, city,
    count(*) FILTER (home_type = 'SINGLE_FAMILY') AS single_family,
    count(*) FILTER (home_type = 'CONDO') AS condo,
    count(*) FILTER (home_type = 'TOWNHOUSE') AS townhouse,
    count(*) FILTER (home_type = 'MULTI_FAMILY') AS multi_family,
    count(*) FILTER (home_type = 'MANUFACTURED') AS manufactured,
    count(*) FILTER (home_type = 'LOT') AS lot,
    count(*) - single_family - condo - townhouse - multi_family - manufactured - lot AS other_types,
    count(*) AS total_listings
FROM (SELECT DISTINCT as_of_date, city, zpid, home_type FROM staged_listings WHERE zpid IS NOT NULL)
GROUP BY as_of_date, city
