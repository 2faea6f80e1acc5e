WITH filled AS (
    FROM (
        SELECT as_of_date, count(*) AS total_rows,
            count(COLUMNS(* EXCLUDE (as_of_date, open_house_info_open_house_showing)))
        FROM raw_listings
        GROUP BY as_of_date
    )
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (as_of_date, total_rows))))
),
varied AS (
    FROM (
        SELECT as_of_date,
            count(DISTINCT COLUMNS(* EXCLUDE (as_of_date, open_house_info_open_house_showing)))
        FROM raw_listings
        GROUP BY as_of_date
    )
    UNPIVOT (distinct_values FOR column_name IN (COLUMNS(* EXCLUDE (as_of_date))))
)
SELECT *, lag(null_share) OVER (PARTITION BY column_name ORDER BY as_of_date) AS previous_null_share
FROM (
    SELECT as_of_date, column_name, total_rows, total_rows - filled_rows AS null_rows,
        distinct_values, null_rows / total_rows AS null_share
    FROM filled
    JOIN varied USING (as_of_date, column_name)
)
