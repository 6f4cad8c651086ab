-- Pearson r between total tracks and followers over the catalogue rows.
WITH catalog AS (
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
)
SELECT 'total_tracks' AS col_a, 'total_tracks' AS col_b, CAST(CASE WHEN regr_sxx(total_tracks, total_tracks) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(total_tracks, total_tracks) AS BIGINT) AS n FROM catalog
UNION ALL
SELECT 'total_tracks' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(total_tracks, follower_count) > 0 AND regr_syy(total_tracks, follower_count) > 0 THEN regr_sxy(total_tracks, follower_count) / sqrt(regr_sxx(total_tracks, follower_count) * regr_syy(total_tracks, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(total_tracks, follower_count) AS BIGINT) AS n FROM catalog
UNION ALL
SELECT 'follower_count' AS col_a, 'total_tracks' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, total_tracks) > 0 AND regr_syy(follower_count, total_tracks) > 0 THEN regr_sxy(follower_count, total_tracks) / sqrt(regr_sxx(follower_count, total_tracks) * regr_syy(follower_count, total_tracks)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, total_tracks) AS BIGINT) AS n FROM catalog
UNION ALL
SELECT 'follower_count' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, follower_count) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(follower_count, follower_count) AS BIGINT) AS n FROM catalog
