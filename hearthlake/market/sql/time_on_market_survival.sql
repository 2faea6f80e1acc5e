WITH homes AS (
    SELECT hometype, daysonzillow AS days_on_market,
        NOT EXISTS (
            FROM raw_listings AS newest
            WHERE newest.zpid = r.zpid
                AND newest.as_of_date = (SELECT max(as_of_date) FROM raw_listings)
        ) AS has_exited
    FROM raw_listings AS r
    WHERE zpid IS NOT NULL AND daysonzillow BETWEEN 0 AND 3650
    QUALIFY row_number() OVER (
        PARTITION BY zpid ORDER BY as_of_date DESC, daysonzillow DESC, hometype DESC
    ) = 1
),
steps AS (
    SELECT hometype, days_on_market,
        (
            SELECT count(*) FROM homes
            WHERE homes.hometype IS NOT DISTINCT FROM e.hometype
                AND homes.days_on_market >= e.days_on_market
        ) AS at_risk,
        exits
    FROM (
        SELECT hometype, days_on_market, count(*) AS exits FROM homes WHERE has_exited GROUP BY ALL
    ) AS e
)
SELECT *,
    product((at_risk - exits) / at_risk) OVER (PARTITION BY hometype ORDER BY days_on_market)
        AS survival
FROM steps
