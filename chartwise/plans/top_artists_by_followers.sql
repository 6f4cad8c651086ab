-- Ten most-followed artists with their catalogue size.
WITH a AS (SELECT artist_id, max(follower_count) AS f FROM artist_socials GROUP BY artist_id HAVING max(follower_count) IS NOT NULL),
t AS (SELECT artist_id, CAST(sum(track_count) AS BIGINT) AS total_tracks FROM albums GROUP BY artist_id),
r AS (SELECT artist_id, f FROM a ORDER BY f DESC, artist_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY f DESC, r.artist_id) AS INTEGER) AS rank, r.artist_id, f AS follower_count, total_tracks
FROM r LEFT JOIN t ON t.artist_id = r.artist_id
