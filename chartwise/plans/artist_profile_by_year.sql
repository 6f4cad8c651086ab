-- Per artist and release decade (year 0 or below is unknown): album rows, tracks,
-- share of the artist's tracks, and the artist's largest follower count.
WITH a AS (
  SELECT artist_id, CASE WHEN year > 0 THEN year - year % 10 END AS decade,
         count(*) AS album_rows, CAST(sum(track_count) AS BIGINT) AS total_tracks
  FROM albums GROUP BY 1, 2),
w AS (SELECT *, sum(total_tracks) OVER (PARTITION BY artist_id) AS artist_total FROM a),
f AS (SELECT artist_id, max(follower_count) AS follower_count FROM artist_socials GROUP BY artist_id)
SELECT w.artist_id, w.decade, w.album_rows, w.total_tracks,
       CASE WHEN w.artist_total > 0 THEN w.total_tracks / w.artist_total END AS catalogue_share,
       f.follower_count
FROM w LEFT JOIN f ON f.artist_id = w.artist_id
