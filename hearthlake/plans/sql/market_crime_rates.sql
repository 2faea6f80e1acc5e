WITH incidents AS (
    SELECT zip_code, CAST(make_timestamp(epoch_us(occurred_at)) AS DATE) AS occurred_on
    FROM crime_reports
    QUALIFY row_number() OVER (
        PARTITION BY report_id ORDER BY reported_at DESC, occurred_at DESC, zip_code DESC
    ) = 1
),
markets AS (
    SELECT as_of_date, zip_code, count(*) AS total_listings,
        quantile_disc(price, 0.5) AS median_price
    FROM staged_listings
    WHERE zip_code IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT markets.*, count(occurred_on) AS incidents_90d
    FROM markets
    LEFT JOIN incidents
        ON incidents.zip_code = markets.zip_code
        AND occurred_on BETWEEN as_of_date - 89 AND as_of_date
    GROUP BY ALL
)
SELECT counted.*,
    CASE WHEN population > 0 THEN 1000 * incidents_90d / population END AS incidents_per_1000
FROM counted
LEFT JOIN zip_areas USING (zip_code)
