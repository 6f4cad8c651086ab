-- Joint ten-by-ten grid counts for each ordered pair of classed artist columns.
WITH rows AS (
WITH m AS (SELECT artist_id, avg(danceability) AS danceability, avg(energy) AS energy, avg(loudness) AS loudness,
                  avg(tempo) AS tempo FROM tracks GROUP BY artist_id),
f AS (SELECT artist_id, max(follower_count) AS follower_count FROM artist_socials GROUP BY artist_id),
j AS (SELECT f.artist_id, f.follower_count, m.danceability, m.energy, m.loudness, m.tempo
      FROM f JOIN m ON m.artist_id = f.artist_id),
t AS (SELECT trunc(quantile_cont(follower_count, 0.9)) AS t FROM j)
SELECT artist_id, follower_count, danceability, energy, loudness, tempo,
       CASE WHEN follower_count > t THEN 'popular' WHEN follower_count <= t THEN 'not popular' END AS popularity_class
FROM j, t
),
rg AS (SELECT CAST(min(follower_count) AS DOUBLE) AS lo_follower_count, CAST(max(follower_count) AS DOUBLE) AS hi_follower_count, CAST(min(danceability) AS DOUBLE) AS lo_danceability, CAST(max(danceability) AS DOUBLE) AS hi_danceability, CAST(min(energy) AS DOUBLE) AS lo_energy, CAST(max(energy) AS DOUBLE) AS hi_energy, CAST(min(loudness) AS DOUBLE) AS lo_loudness, CAST(max(loudness) AS DOUBLE) AS hi_loudness, CAST(min(tempo) AS DOUBLE) AS lo_tempo, CAST(max(tempo) AS DOUBLE) AS hi_tempo FROM rows),
bn AS (SELECT popularity_class, CASE WHEN follower_count IS NULL THEN NULL WHEN hi_follower_count = lo_follower_count THEN 1 ELSE least(CAST(floor((follower_count - lo_follower_count) / ((hi_follower_count - lo_follower_count) / 10)) AS INTEGER) + 1, 10) END AS b_follower_count, CASE WHEN danceability IS NULL THEN NULL WHEN hi_danceability = lo_danceability THEN 1 ELSE least(CAST(floor((danceability - lo_danceability) / ((hi_danceability - lo_danceability) / 10)) AS INTEGER) + 1, 10) END AS b_danceability, CASE WHEN energy IS NULL THEN NULL WHEN hi_energy = lo_energy THEN 1 ELSE least(CAST(floor((energy - lo_energy) / ((hi_energy - lo_energy) / 10)) AS INTEGER) + 1, 10) END AS b_energy, CASE WHEN loudness IS NULL THEN NULL WHEN hi_loudness = lo_loudness THEN 1 ELSE least(CAST(floor((loudness - lo_loudness) / ((hi_loudness - lo_loudness) / 10)) AS INTEGER) + 1, 10) END AS b_loudness, CASE WHEN tempo IS NULL THEN NULL WHEN hi_tempo = lo_tempo THEN 1 ELSE least(CAST(floor((tempo - lo_tempo) / ((hi_tempo - lo_tempo) / 10)) AS INTEGER) + 1, 10) END AS b_tempo FROM rows, rg),
p AS (
  SELECT 'follower_count' AS col_x, 'danceability' AS col_y, b_follower_count AS bin_x, b_danceability AS bin_y, popularity_class FROM bn WHERE b_follower_count IS NOT NULL AND b_danceability IS NOT NULL
  UNION ALL SELECT 'follower_count' AS col_x, 'energy' AS col_y, b_follower_count AS bin_x, b_energy AS bin_y, popularity_class FROM bn WHERE b_follower_count IS NOT NULL AND b_energy IS NOT NULL
  UNION ALL SELECT 'follower_count' AS col_x, 'loudness' AS col_y, b_follower_count AS bin_x, b_loudness AS bin_y, popularity_class FROM bn WHERE b_follower_count IS NOT NULL AND b_loudness IS NOT NULL
  UNION ALL SELECT 'follower_count' AS col_x, 'tempo' AS col_y, b_follower_count AS bin_x, b_tempo AS bin_y, popularity_class FROM bn WHERE b_follower_count IS NOT NULL AND b_tempo IS NOT NULL
  UNION ALL SELECT 'danceability' AS col_x, 'follower_count' AS col_y, b_danceability AS bin_x, b_follower_count AS bin_y, popularity_class FROM bn WHERE b_danceability IS NOT NULL AND b_follower_count IS NOT NULL
  UNION ALL SELECT 'danceability' AS col_x, 'energy' AS col_y, b_danceability AS bin_x, b_energy AS bin_y, popularity_class FROM bn WHERE b_danceability IS NOT NULL AND b_energy IS NOT NULL
  UNION ALL SELECT 'danceability' AS col_x, 'loudness' AS col_y, b_danceability AS bin_x, b_loudness AS bin_y, popularity_class FROM bn WHERE b_danceability IS NOT NULL AND b_loudness IS NOT NULL
  UNION ALL SELECT 'danceability' AS col_x, 'tempo' AS col_y, b_danceability AS bin_x, b_tempo AS bin_y, popularity_class FROM bn WHERE b_danceability IS NOT NULL AND b_tempo IS NOT NULL
  UNION ALL SELECT 'energy' AS col_x, 'follower_count' AS col_y, b_energy AS bin_x, b_follower_count AS bin_y, popularity_class FROM bn WHERE b_energy IS NOT NULL AND b_follower_count IS NOT NULL
  UNION ALL SELECT 'energy' AS col_x, 'danceability' AS col_y, b_energy AS bin_x, b_danceability AS bin_y, popularity_class FROM bn WHERE b_energy IS NOT NULL AND b_danceability IS NOT NULL
  UNION ALL SELECT 'energy' AS col_x, 'loudness' AS col_y, b_energy AS bin_x, b_loudness AS bin_y, popularity_class FROM bn WHERE b_energy IS NOT NULL AND b_loudness IS NOT NULL
  UNION ALL SELECT 'energy' AS col_x, 'tempo' AS col_y, b_energy AS bin_x, b_tempo AS bin_y, popularity_class FROM bn WHERE b_energy IS NOT NULL AND b_tempo IS NOT NULL
  UNION ALL SELECT 'loudness' AS col_x, 'follower_count' AS col_y, b_loudness AS bin_x, b_follower_count AS bin_y, popularity_class FROM bn WHERE b_loudness IS NOT NULL AND b_follower_count IS NOT NULL
  UNION ALL SELECT 'loudness' AS col_x, 'danceability' AS col_y, b_loudness AS bin_x, b_danceability AS bin_y, popularity_class FROM bn WHERE b_loudness IS NOT NULL AND b_danceability IS NOT NULL
  UNION ALL SELECT 'loudness' AS col_x, 'energy' AS col_y, b_loudness AS bin_x, b_energy AS bin_y, popularity_class FROM bn WHERE b_loudness IS NOT NULL AND b_energy IS NOT NULL
  UNION ALL SELECT 'loudness' AS col_x, 'tempo' AS col_y, b_loudness AS bin_x, b_tempo AS bin_y, popularity_class FROM bn WHERE b_loudness IS NOT NULL AND b_tempo IS NOT NULL
  UNION ALL SELECT 'tempo' AS col_x, 'follower_count' AS col_y, b_tempo AS bin_x, b_follower_count AS bin_y, popularity_class FROM bn WHERE b_tempo IS NOT NULL AND b_follower_count IS NOT NULL
  UNION ALL SELECT 'tempo' AS col_x, 'danceability' AS col_y, b_tempo AS bin_x, b_danceability AS bin_y, popularity_class FROM bn WHERE b_tempo IS NOT NULL AND b_danceability IS NOT NULL
  UNION ALL SELECT 'tempo' AS col_x, 'energy' AS col_y, b_tempo AS bin_x, b_energy AS bin_y, popularity_class FROM bn WHERE b_tempo IS NOT NULL AND b_energy IS NOT NULL
  UNION ALL SELECT 'tempo' AS col_x, 'loudness' AS col_y, b_tempo AS bin_x, b_loudness AS bin_y, popularity_class FROM bn WHERE b_tempo IS NOT NULL AND b_loudness IS NOT NULL
)
SELECT col_x, col_y, bin_x, bin_y, popularity_class, count(*) AS count FROM p GROUP BY ALL
