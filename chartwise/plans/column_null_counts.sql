-- Type, null count (NaN counts as null) and non-null count per column.
SELECT 'albums' AS table_name, 'album_id' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (album_id IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (album_id IS NULL)) AS non_nulls FROM albums
UNION ALL
SELECT 'albums' AS table_name, 'artist_id' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (artist_id IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (artist_id IS NULL)) AS non_nulls FROM albums
UNION ALL
SELECT 'albums' AS table_name, 'name' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (name IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (name IS NULL)) AS non_nulls FROM albums
UNION ALL
SELECT 'albums' AS table_name, 'year' AS column_name, 'INT' AS data_type, count(*) FILTER (WHERE (year IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (year IS NULL)) AS non_nulls FROM albums
UNION ALL
SELECT 'albums' AS table_name, 'track_count' AS column_name, 'INT' AS data_type, count(*) FILTER (WHERE (track_count IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (track_count IS NULL)) AS non_nulls FROM albums
UNION ALL
SELECT 'tracks' AS table_name, 'track_id' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (track_id IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (track_id IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'album_id' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (album_id IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (album_id IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'artist_id' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (artist_id IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (artist_id IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'artist_name' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (artist_name IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (artist_name IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'label' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (label IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (label IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'track_name' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (track_name IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (track_name IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'duration_ms' AS column_name, 'BIGINT' AS data_type, count(*) FILTER (WHERE (duration_ms IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (duration_ms IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'explicit' AS column_name, 'BOOLEAN' AS data_type, count(*) FILTER (WHERE (explicit IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (explicit IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'preview_url' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (preview_url IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (preview_url IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'isrc' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (isrc IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (isrc IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'danceability' AS column_name, 'DOUBLE' AS data_type, count(*) FILTER (WHERE (danceability IS NULL OR isnan(danceability))) AS nulls, count(*) FILTER (WHERE NOT (danceability IS NULL OR isnan(danceability))) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'energy' AS column_name, 'DOUBLE' AS data_type, count(*) FILTER (WHERE (energy IS NULL OR isnan(energy))) AS nulls, count(*) FILTER (WHERE NOT (energy IS NULL OR isnan(energy))) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'key' AS column_name, 'INT' AS data_type, count(*) FILTER (WHERE (key IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (key IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'loudness' AS column_name, 'DOUBLE' AS data_type, count(*) FILTER (WHERE (loudness IS NULL OR isnan(loudness))) AS nulls, count(*) FILTER (WHERE NOT (loudness IS NULL OR isnan(loudness))) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'mode' AS column_name, 'INT' AS data_type, count(*) FILTER (WHERE (mode IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (mode IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'speechiness' AS column_name, 'DOUBLE' AS data_type, count(*) FILTER (WHERE (speechiness IS NULL OR isnan(speechiness))) AS nulls, count(*) FILTER (WHERE NOT (speechiness IS NULL OR isnan(speechiness))) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'acousticness' AS column_name, 'DOUBLE' AS data_type, count(*) FILTER (WHERE (acousticness IS NULL OR isnan(acousticness))) AS nulls, count(*) FILTER (WHERE NOT (acousticness IS NULL OR isnan(acousticness))) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'instrumentalness' AS column_name, 'DOUBLE' AS data_type, count(*) FILTER (WHERE (instrumentalness IS NULL OR isnan(instrumentalness))) AS nulls, count(*) FILTER (WHERE NOT (instrumentalness IS NULL OR isnan(instrumentalness))) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'liveness' AS column_name, 'DOUBLE' AS data_type, count(*) FILTER (WHERE (liveness IS NULL OR isnan(liveness))) AS nulls, count(*) FILTER (WHERE NOT (liveness IS NULL OR isnan(liveness))) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'valence' AS column_name, 'DOUBLE' AS data_type, count(*) FILTER (WHERE (valence IS NULL OR isnan(valence))) AS nulls, count(*) FILTER (WHERE NOT (valence IS NULL OR isnan(valence))) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'tempo' AS column_name, 'DOUBLE' AS data_type, count(*) FILTER (WHERE (tempo IS NULL OR isnan(tempo))) AS nulls, count(*) FILTER (WHERE NOT (tempo IS NULL OR isnan(tempo))) AS non_nulls FROM tracks
UNION ALL
SELECT 'tracks' AS table_name, 'time_signature' AS column_name, 'INT' AS data_type, count(*) FILTER (WHERE (time_signature IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (time_signature IS NULL)) AS non_nulls FROM tracks
UNION ALL
SELECT 'artist_socials' AS table_name, 'artist_id' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (artist_id IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (artist_id IS NULL)) AS non_nulls FROM artist_socials
UNION ALL
SELECT 'artist_socials' AS table_name, 'follower_count' AS column_name, 'BIGINT' AS data_type, count(*) FILTER (WHERE (follower_count IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (follower_count IS NULL)) AS non_nulls FROM artist_socials
UNION ALL
SELECT 'artist_socials' AS table_name, 'twitter' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (twitter IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (twitter IS NULL)) AS non_nulls FROM artist_socials
UNION ALL
SELECT 'artist_socials' AS table_name, 'instagram' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (instagram IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (instagram IS NULL)) AS non_nulls FROM artist_socials
UNION ALL
SELECT 'twitter' AS table_name, 'id' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (id IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (id IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'name' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (name IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (name IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'username' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (username IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (username IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'bio' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (bio IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (bio IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'location' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (location IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (location IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'url' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (url IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (url IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'join_date' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (join_date IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (join_date IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'join_time' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (join_time IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (join_time IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'tweets' AS column_name, 'BIGINT' AS data_type, count(*) FILTER (WHERE (tweets IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (tweets IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'following' AS column_name, 'BIGINT' AS data_type, count(*) FILTER (WHERE (following IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (following IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'followers' AS column_name, 'BIGINT' AS data_type, count(*) FILTER (WHERE (followers IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (followers IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'likes' AS column_name, 'BIGINT' AS data_type, count(*) FILTER (WHERE (likes IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (likes IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'media' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (media IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (media IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'private' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (private IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (private IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'verified' AS column_name, 'INT' AS data_type, count(*) FILTER (WHERE (verified IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (verified IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'profile_image_url' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (profile_image_url IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (profile_image_url IS NULL)) AS non_nulls FROM twitter
UNION ALL
SELECT 'twitter' AS table_name, 'background_image' AS column_name, 'STRING' AS data_type, count(*) FILTER (WHERE (background_image IS NULL)) AS nulls, count(*) FILTER (WHERE NOT (background_image IS NULL)) AS non_nulls FROM twitter
