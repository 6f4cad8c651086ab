-- One row per artist and name spelling, for artists whose handle matches an account.
WITH handles AS (
  SELECT *, CASE WHEN len(string_split(twitter, '/')) >= 4
                 THEN split_part(split_part(twitter, '/', 4), '?', 1) END AS handle
  FROM artist_socials
),
known AS (
  SELECT artist_id, max(follower_count) AS follower_count, max(instagram) AS instagram
  FROM handles
  WHERE handle IN (SELECT username FROM twitter WHERE username IS NOT NULL)
  GROUP BY artist_id
),
totals AS (
  SELECT artist_id, CAST(sum(track_count) AS BIGINT) AS total_tracks
  FROM albums GROUP BY artist_id
),
names AS (SELECT DISTINCT artist_id, artist_name FROM tracks)
SELECT k.artist_id, n.artist_name, k.follower_count, t.total_tracks, k.instagram
FROM known k
JOIN totals t ON t.artist_id = k.artist_id
JOIN names n ON n.artist_id = k.artist_id
WHERE t.total_tracks <= 500
