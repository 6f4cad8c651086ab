-- Exact repeated rows per table.
SELECT 'albums' AS table_name, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS largest_group
FROM (SELECT count(*) AS c FROM albums GROUP BY album_id, artist_id, name, year, track_count)
UNION ALL
SELECT 'tracks' AS table_name, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS largest_group
FROM (SELECT count(*) AS c FROM tracks GROUP BY track_id, album_id, artist_id, artist_name, label, track_name, duration_ms, explicit, preview_url, isrc, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, time_signature)
UNION ALL
SELECT 'artist_socials' AS table_name, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS largest_group
FROM (SELECT count(*) AS c FROM artist_socials GROUP BY artist_id, follower_count, twitter, instagram)
UNION ALL
SELECT 'twitter' AS table_name, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS largest_group
FROM (SELECT count(*) AS c FROM twitter GROUP BY id, name, username, bio, location, url, join_date, join_time, tweets, following, followers, likes, media, private, verified, profile_image_url, background_image)
UNION ALL
SELECT 'album_payloads' AS table_name, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS largest_group
FROM (SELECT count(*) AS c FROM album_payloads GROUP BY batch_id, fetched_at, payload)
UNION ALL
SELECT 'feature_payloads' AS table_name, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, max(c) AS largest_group
FROM (SELECT count(*) AS c FROM feature_payloads GROUP BY batch_id, chunk_no, fetched_at, payload)
