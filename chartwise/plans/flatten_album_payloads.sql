-- One flat row per track item of readable album responses.
WITH flat AS (
  SELECT batch_id, fetched_at,
         json_extract_string(al, '$.id') AS album_id,
         json_extract_string(al, '$.artists[0].id') AS artist_id,
         json_extract_string(al, '$.artists[0].name') AS artist_name,
         json_extract_string(al, '$.label') AS label,
         json_extract_string(it, '$.id') AS track_id,
         json_extract_string(it, '$.name') AS track_name,
         TRY_CAST(json_extract(it, '$.duration_ms') AS BIGINT) AS duration_ms,
         TRY_CAST(json_extract(it, '$.explicit') AS BOOLEAN) AS explicit,
         json_extract_string(it, '$.preview_url') AS preview_url,
         json_extract_string(it, '$.external_ids.isrc') AS isrc
  FROM (
    SELECT batch_id, fetched_at, al, unnest(json_extract(al, '$.tracks.items[*]')) AS it
    FROM (
      SELECT batch_id, fetched_at, unnest(json_extract(payload, '$.albums[*]')) AS al
      FROM album_payloads
      WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.albums') = 'ARRAY' ELSE false END
    ) WHERE json_type(al) <> 'NULL' AND json_type(al, '$.tracks.items') = 'ARRAY'
  )
)
SELECT * FROM flat
