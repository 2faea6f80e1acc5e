WITH RECURSIVE places AS {{matching/folded_places}},
links AS (
    FROM (
        SELECT a.zpid AS one, b.zpid AS other
        FROM places AS a JOIN places AS b USING (unit, zipcode, address)
        WHERE regexp_matches(address, '^[0-9]')
        UNION
        SELECT a.zpid, b.zpid
        FROM places AS a JOIN places AS b USING (unit, latitude, longitude)
        WHERE latitude <> 0 OR longitude <> 0
    )
),
reached AS (
    SELECT zpid, zpid AS member FROM places
    UNION
    SELECT zpid, other FROM reached JOIN links ON one = member
)
SELECT zpid, min(member) AS property_id, count(DISTINCT member) AS property_size
FROM reached
GROUP BY ALL
