-- One row per non-null audio-feature element of readable responses.
WITH feats AS (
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
SELECT * FROM feats
