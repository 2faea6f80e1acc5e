WITH placed AS (
    SELECT search_id, as_of_date, latitude IS NULL OR longitude IS NULL AS unplaced,
        EXISTS (
            FROM search_areas AS a
            WHERE a.search_id = r.search_id
                AND r.latitude BETWEEN south AND north AND r.longitude BETWEEN west AND east
        ) AS in_box,
        EXISTS (
            FROM search_areas AS a JOIN zip_areas USING (region_id)
            WHERE a.search_id = r.search_id AND zip_code = r.zipcode
        ) AS in_region
    FROM {{sources/page_scan}} AS r
)
SELECT search_id, as_of_date, count(*) AS records,
    count(*) FILTER (unplaced) AS unplaced,
    count(*) FILTER (in_box) AS in_box,
    count(*) FILTER (in_region) AS in_region,
    count(*) FILTER (in_box AND in_region) AS in_both
FROM placed
GROUP BY ALL
