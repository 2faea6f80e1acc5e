WITH entries AS {{quality/listing_entries}}
SELECT target_layer, as_of_date, strftime(as_of_date, '%Y-%m-%d') AS partition_key,
    make_timestamp(epoch_us(min(registered_at))) AS waiting_since
FROM entries AS upstream
JOIN (VALUES ('raw', 'staged'), ('staged', 'curated')) AS flow(layer, target_layer) USING (layer)
WHERE NOT EXISTS (
    FROM entries WHERE entries.layer = target_layer AND entries.as_of_date = upstream.as_of_date
)
GROUP BY ALL
