-- One wide row per artist of artist_socials.
WITH s AS (SELECT artist_id, max(follower_count) AS follower_count, min(CASE WHEN len(string_split(twitter, '/')) >= 4 THEN split_part(split_part(twitter, '/', 4), '?', 1) END) AS handle
           FROM artist_socials GROUP BY artist_id),
r AS (SELECT username, max(followers) AS account_followers FROM twitter WHERE username IS NOT NULL GROUP BY username),
t AS (SELECT artist_id, CAST(sum(track_count) AS BIGINT) AS total_tracks FROM albums GROUP BY artist_id),
a AS (SELECT artist_id, count(*) AS track_rows, avg(danceability) AS danceability, avg(energy) AS energy,
             avg(valence) AS valence, avg(tempo) AS tempo FROM tracks GROUP BY artist_id)
SELECT s.artist_id, s.follower_count, s.handle, r.account_followers, t.total_tracks,
       coalesce(a.track_rows, 0) AS track_rows, a.danceability, a.energy, a.valence, a.tempo
FROM s LEFT JOIN r ON r.username = s.handle
LEFT JOIN t ON t.artist_id = s.artist_id
LEFT JOIN a ON a.artist_id = s.artist_id
