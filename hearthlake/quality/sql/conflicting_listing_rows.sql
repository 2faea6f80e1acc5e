WITH compared AS (
    SELECT * EXCLUDE (lotareaunit, open_house_info_open_house_showing)
    FROM raw_listings
    WHERE zpid IS NOT NULL
),
differences AS (
    SELECT as_of_date, zpid, string_agg(name, ',' ORDER BY name) AS differing_columns
    FROM (
        SELECT as_of_date, zpid, count(DISTINCT [COLUMNS(* EXCLUDE (as_of_date, zpid))])
        FROM compared
        GROUP BY as_of_date, zpid
    )
    UNPIVOT (variety FOR name IN (COLUMNS(* EXCLUDE (as_of_date, zpid))))
    WHERE variety > 1
    GROUP BY ALL
)
SELECT as_of_date, zpid, count(*) AS row_count, count(DISTINCT compared) AS versions,
    differing_columns, min(price) AS lowest_price, max(price) AS highest_price
FROM compared
JOIN differences USING (as_of_date, zpid)
GROUP BY as_of_date, zpid, differing_columns
