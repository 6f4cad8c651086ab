-- Rounded mean followers of catalogue rows above the p90, per track bin, nine bins.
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
),
threshold AS (SELECT quantile_cont(follower_count, 0.9) AS t FROM catalog),
binned AS (
  SELECT follower_count,
         CASE WHEN total_tracks <= 25 THEN 9 WHEN total_tracks <= 50 THEN 8
              WHEN total_tracks <= 75 THEN 7 WHEN total_tracks <= 100 THEN 6
              WHEN total_tracks <= 125 THEN 5 WHEN total_tracks <= 150 THEN 4
              WHEN total_tracks <= 175 THEN 3 WHEN total_tracks <= 200 THEN 2
              WHEN total_tracks > 200 THEN 1 END AS bin_order
  FROM catalog, threshold WHERE follower_count > t
),
bins(bin_order, track_bin) AS (VALUES (1, '200+'), (2, '176-200'), (3, '151-175'), (4, '126-150'),
  (5, '101-125'), (6, '76-100'), (7, '51-75'), (8, '26-50'), (9, '1-25'))
SELECT b.bin_order, b.track_bin, CAST(round_even(avg(m.follower_count), 0) AS DOUBLE) AS avg_followers
FROM bins b LEFT JOIN binned m ON m.bin_order = b.bin_order
GROUP BY b.bin_order, b.track_bin
ORDER BY b.bin_order
