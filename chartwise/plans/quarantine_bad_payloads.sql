-- Response rows that are not valid JSON with the expected top-level array.
SELECT 'album_payloads' AS source_table, batch_id, CAST(NULL AS INTEGER) AS chunk_no, fetched_at,
       CAST(length(payload) AS INTEGER) AS payload_chars
FROM album_payloads
WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.albums') = 'ARRAY' END, false)
UNION ALL
SELECT 'feature_payloads', batch_id, chunk_no, fetched_at, CAST(length(payload) AS INTEGER)
FROM feature_payloads
WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.audio_features') = 'ARRAY' END, false)
