-- Narrowest nullable type per column: whole-number doubles become BIGINT.
SELECT 'albums' AS table_name, 'album_id' AS column_name, 1 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'albums' AS table_name, 'artist_id' AS column_name, 2 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'albums' AS table_name, 'name' AS column_name, 3 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'albums' AS table_name, 'year' AS column_name, 4 AS position, 'INT' AS source_type, 'INT' AS inferred_type
UNION ALL
SELECT 'albums' AS table_name, 'track_count' AS column_name, 5 AS position, 'INT' AS source_type, 'INT' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'track_id' AS column_name, 1 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'album_id' AS column_name, 2 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'artist_id' AS column_name, 3 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'artist_name' AS column_name, 4 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'label' AS column_name, 5 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'track_name' AS column_name, 6 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'duration_ms' AS column_name, 7 AS position, 'BIGINT' AS source_type, 'BIGINT' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'explicit' AS column_name, 8 AS position, 'BOOLEAN' AS source_type, 'BOOLEAN' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'preview_url' AS column_name, 9 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'isrc' AS column_name, 10 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'danceability' AS column_name, 11 AS position, 'DOUBLE' AS source_type, CASE WHEN count(*) FILTER (WHERE danceability IS NOT NULL AND NOT isnan(danceability)) > 0 AND bool_and(TRY_CAST(danceability AS BIGINT) = danceability) FILTER (WHERE danceability IS NOT NULL AND NOT isnan(danceability)) THEN 'BIGINT' ELSE 'DOUBLE' END AS inferred_type FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'energy' AS column_name, 12 AS position, 'DOUBLE' AS source_type, CASE WHEN count(*) FILTER (WHERE energy IS NOT NULL AND NOT isnan(energy)) > 0 AND bool_and(TRY_CAST(energy AS BIGINT) = energy) FILTER (WHERE energy IS NOT NULL AND NOT isnan(energy)) THEN 'BIGINT' ELSE 'DOUBLE' END AS inferred_type FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'key' AS column_name, 13 AS position, 'INT' AS source_type, 'INT' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'loudness' AS column_name, 14 AS position, 'DOUBLE' AS source_type, CASE WHEN count(*) FILTER (WHERE loudness IS NOT NULL AND NOT isnan(loudness)) > 0 AND bool_and(TRY_CAST(loudness AS BIGINT) = loudness) FILTER (WHERE loudness IS NOT NULL AND NOT isnan(loudness)) THEN 'BIGINT' ELSE 'DOUBLE' END AS inferred_type FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'mode' AS column_name, 15 AS position, 'INT' AS source_type, 'INT' AS inferred_type
UNION ALL
SELECT 'tracks' AS table_name, 'speechiness' AS column_name, 16 AS position, 'DOUBLE' AS source_type, CASE WHEN count(*) FILTER (WHERE speechiness IS NOT NULL AND NOT isnan(speechiness)) > 0 AND bool_and(TRY_CAST(speechiness AS BIGINT) = speechiness) FILTER (WHERE speechiness IS NOT NULL AND NOT isnan(speechiness)) THEN 'BIGINT' ELSE 'DOUBLE' END AS inferred_type FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'acousticness' AS column_name, 17 AS position, 'DOUBLE' AS source_type, CASE WHEN count(*) FILTER (WHERE acousticness IS NOT NULL AND NOT isnan(acousticness)) > 0 AND bool_and(TRY_CAST(acousticness AS BIGINT) = acousticness) FILTER (WHERE acousticness IS NOT NULL AND NOT isnan(acousticness)) THEN 'BIGINT' ELSE 'DOUBLE' END AS inferred_type FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'instrumentalness' AS column_name, 18 AS position, 'DOUBLE' AS source_type, CASE WHEN count(*) FILTER (WHERE instrumentalness IS NOT NULL AND NOT isnan(instrumentalness)) > 0 AND bool_and(TRY_CAST(instrumentalness AS BIGINT) = instrumentalness) FILTER (WHERE instrumentalness IS NOT NULL AND NOT isnan(instrumentalness)) THEN 'BIGINT' ELSE 'DOUBLE' END AS inferred_type FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'liveness' AS column_name, 19 AS position, 'DOUBLE' AS source_type, CASE WHEN count(*) FILTER (WHERE liveness IS NOT NULL AND NOT isnan(liveness)) > 0 AND bool_and(TRY_CAST(liveness AS BIGINT) = liveness) FILTER (WHERE liveness IS NOT NULL AND NOT isnan(liveness)) THEN 'BIGINT' ELSE 'DOUBLE' END AS inferred_type FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'valence' AS column_name, 20 AS position, 'DOUBLE' AS source_type, CASE WHEN count(*) FILTER (WHERE valence IS NOT NULL AND NOT isnan(valence)) > 0 AND bool_and(TRY_CAST(valence AS BIGINT) = valence) FILTER (WHERE valence IS NOT NULL AND NOT isnan(valence)) THEN 'BIGINT' ELSE 'DOUBLE' END AS inferred_type FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'tempo' AS column_name, 21 AS position, 'DOUBLE' AS source_type, CASE WHEN count(*) FILTER (WHERE tempo IS NOT NULL AND NOT isnan(tempo)) > 0 AND bool_and(TRY_CAST(tempo AS BIGINT) = tempo) FILTER (WHERE tempo IS NOT NULL AND NOT isnan(tempo)) THEN 'BIGINT' ELSE 'DOUBLE' END AS inferred_type FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'time_signature' AS column_name, 22 AS position, 'INT' AS source_type, 'INT' AS inferred_type
UNION ALL
SELECT 'artist_socials' AS table_name, 'artist_id' AS column_name, 1 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'artist_socials' AS table_name, 'follower_count' AS column_name, 2 AS position, 'BIGINT' AS source_type, 'BIGINT' AS inferred_type
UNION ALL
SELECT 'artist_socials' AS table_name, 'twitter' AS column_name, 3 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'artist_socials' AS table_name, 'instagram' AS column_name, 4 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'id' AS column_name, 1 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'name' AS column_name, 2 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'username' AS column_name, 3 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'bio' AS column_name, 4 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'location' AS column_name, 5 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'url' AS column_name, 6 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'join_date' AS column_name, 7 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'join_time' AS column_name, 8 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'tweets' AS column_name, 9 AS position, 'BIGINT' AS source_type, 'BIGINT' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'following' AS column_name, 10 AS position, 'BIGINT' AS source_type, 'BIGINT' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'followers' AS column_name, 11 AS position, 'BIGINT' AS source_type, 'BIGINT' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'likes' AS column_name, 12 AS position, 'BIGINT' AS source_type, 'BIGINT' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'media' AS column_name, 13 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'private' AS column_name, 14 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'verified' AS column_name, 15 AS position, 'INT' AS source_type, 'INT' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'profile_image_url' AS column_name, 16 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
UNION ALL
SELECT 'twitter' AS table_name, 'background_image' AS column_name, 17 AS position, 'STRING' AS source_type, 'STRING' AS inferred_type
