WITH listed AS (
    SELECT *, split_part(address, ' ', 1) AS house_number
    FROM {{matching/folded_places}}
    WHERE regexp_full_match(house_number, '[0-9]+')
)
SELECT a.zpid AS zpid_a, b.zpid AS zpid_b, min(levenshtein(a.address, b.address)) AS edit_distance
FROM listed AS a
JOIN listed AS b USING (zipcode, house_number, unit)
WHERE a.zpid < b.zpid
    AND 5 * levenshtein(a.address, b.address) <= greatest(length(a.address), length(b.address))
GROUP BY ALL
