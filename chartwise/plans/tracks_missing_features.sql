-- Fetched track and album pairs with no feature element for the track.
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
),
feats AS (
  SELECT batch_id, chunk_no, fetched_at, json_extract_string(f, '$.id') AS track_id,
         TRY_CAST(json_extract(f, '$.danceability') AS DOUBLE) AS danceability,
         TRY_CAST(json_extract(f, '$.energy') AS DOUBLE) AS energy,
         TRY_CAST(json_extract(f, '$.key') AS INTEGER) AS key,
         TRY_CAST(json_extract(f, '$.loudness') AS DOUBLE) AS loudness,
         TRY_CAST(json_extract(f, '$.mode') AS INTEGER) AS mode,
         TRY_CAST(json_extract(f, '$.speechiness') AS DOUBLE) AS speechiness,
         TRY_CAST(json_extract(f, '$.acousticness') AS DOUBLE) AS acousticness,
         TRY_CAST(json_extract(f, '$.instrumentalness') AS DOUBLE) AS instrumentalness,
         TRY_CAST(json_extract(f, '$.liveness') AS DOUBLE) AS liveness,
         TRY_CAST(json_extract(f, '$.valence') AS DOUBLE) AS valence,
         TRY_CAST(json_extract(f, '$.tempo') AS DOUBLE) AS tempo,
         TRY_CAST(json_extract(f, '$.time_signature') AS INTEGER) AS time_signature
  FROM (
    SELECT batch_id, chunk_no, fetched_at, unnest(json_extract(payload, '$.audio_features[*]')) AS f
    FROM feature_payloads
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.audio_features') = 'ARRAY' ELSE false END
  ) WHERE json_type(f) <> 'NULL'
)
SELECT track_id, album_id, min(batch_id) AS first_batch_id, count(*) AS fetches
FROM flat t
WHERE NOT EXISTS (SELECT 1 FROM feats f WHERE f.track_id = t.track_id)
GROUP BY track_id, album_id
