WITH panel AS (
    FROM staged_listings
    WHERE as_of_date NOT IN (
        SELECT as_of_date FROM {{quality/listing_entries}} WHERE layer = 'curated'
    )
)
FROM {{operators/panel_metrics}}
