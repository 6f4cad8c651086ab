-- Artists with a matched handle between p85 and p95 of followers.
WITH s AS (SELECT *, CASE WHEN len(string_split(twitter, '/')) >= 4 THEN split_part(split_part(twitter, '/', 4), '?', 1) END AS handle FROM artist_socials),
a AS (SELECT artist_id, max(follower_count) AS follower_count FROM s
      WHERE handle IN (SELECT username FROM twitter WHERE username IS NOT NULL) GROUP BY artist_id),
t AS (SELECT artist_id, CAST(sum(track_count) AS BIGINT) AS total_tracks FROM albums GROUP BY artist_id),
p AS (SELECT a.artist_id, follower_count, total_tracks FROM a JOIN t USING (artist_id) WHERE total_tracks <= 500),
q AS (SELECT quantile_cont(follower_count, 0.85) AS lo, quantile_cont(follower_count, 0.9) AS mid,
             quantile_cont(follower_count, 0.95) AS hi FROM p)
SELECT artist_id, follower_count, total_tracks, CAST(trunc(mid) AS BIGINT) AS p90_whole
FROM p, q WHERE follower_count BETWEEN lo AND hi AND total_tracks <= 500
