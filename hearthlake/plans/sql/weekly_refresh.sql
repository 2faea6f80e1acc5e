WITH loaded AS {{plans/build_raw_layer}},
refreshed AS (
    FROM raw_listings WHERE as_of_date NOT IN (SELECT as_of_date FROM loaded)
    UNION ALL BY NAME
    FROM loaded
),
added AS (
    WITH raw_listings AS (FROM refreshed)
    FROM {{plans/build_staged_layer}}
),
panel AS (FROM staged_listings UNION ALL BY NAME FROM added)
FROM {{operators/panel_metrics}}
