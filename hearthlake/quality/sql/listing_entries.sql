-- The catalog's entries for the listings tables, with the day that each one names.
SELECT *, try_cast(left(partition_value, 10) AS DATE) AS as_of_date
FROM catalog_partitions
WHERE dataset = 'listings'
    AND regexp_matches(partition_value, '^\d{4}-\d{2}-\d{2}')
    AND as_of_date IS NOT NULL
