-- The places that each id was listed at, with address and unit folded for comparison.
SELECT DISTINCT zpid, zipcode, latitude, longitude,
    lower(trim(regexp_replace(coalesce(streetaddress, ''), '[^A-Za-z0-9]+', ' ', 'g'))) AS address,
    lower(trim(regexp_replace(coalesce(unit, ''), '[^A-Za-z0-9]+', ' ', 'g'))) AS unit
FROM raw_listings
WHERE zpid IS NOT NULL
