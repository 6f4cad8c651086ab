-- Fetches, unreadable responses, chunks and fetch times per collection batch.
WITH r AS (
  SELECT batch_id, true AS is_album, CAST(NULL AS INTEGER) AS chunk_no, fetched_at,
         NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.albums') = 'ARRAY' END, false) AS bad
  FROM album_payloads
  UNION ALL
  SELECT batch_id, false, chunk_no, fetched_at,
         NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.audio_features') = 'ARRAY' END, false)
  FROM feature_payloads
)
SELECT batch_id, count(*) FILTER (WHERE is_album) AS album_rows,
       count(*) FILTER (WHERE is_album AND bad) AS bad_album_rows,
       count(*) FILTER (WHERE NOT is_album) AS feature_rows,
       count(*) FILTER (WHERE NOT is_album AND bad) AS bad_feature_rows,
       count(DISTINCT chunk_no) AS feature_chunks,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM r GROUP BY batch_id
