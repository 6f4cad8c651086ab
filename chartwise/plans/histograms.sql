-- Ten-bin equal-width histogram of every numeric track column.
WITH l AS (
  SELECT 'duration_ms' AS column_name, CAST(duration_ms AS DOUBLE) AS x FROM tracks WHERE duration_ms IS NOT NULL
  UNION ALL SELECT 'danceability' AS column_name, CAST(danceability AS DOUBLE) AS x FROM tracks WHERE danceability IS NOT NULL
  UNION ALL SELECT 'energy' AS column_name, CAST(energy AS DOUBLE) AS x FROM tracks WHERE energy IS NOT NULL
  UNION ALL SELECT 'key' AS column_name, CAST(key AS DOUBLE) AS x FROM tracks WHERE key IS NOT NULL
  UNION ALL SELECT 'loudness' AS column_name, CAST(loudness AS DOUBLE) AS x FROM tracks WHERE loudness IS NOT NULL
  UNION ALL SELECT 'mode' AS column_name, CAST(mode AS DOUBLE) AS x FROM tracks WHERE mode IS NOT NULL
  UNION ALL SELECT 'speechiness' AS column_name, CAST(speechiness AS DOUBLE) AS x FROM tracks WHERE speechiness IS NOT NULL
  UNION ALL SELECT 'acousticness' AS column_name, CAST(acousticness AS DOUBLE) AS x FROM tracks WHERE acousticness IS NOT NULL
  UNION ALL SELECT 'instrumentalness' AS column_name, CAST(instrumentalness AS DOUBLE) AS x FROM tracks WHERE instrumentalness IS NOT NULL
  UNION ALL SELECT 'liveness' AS column_name, CAST(liveness AS DOUBLE) AS x FROM tracks WHERE liveness IS NOT NULL
  UNION ALL SELECT 'valence' AS column_name, CAST(valence AS DOUBLE) AS x FROM tracks WHERE valence IS NOT NULL
  UNION ALL SELECT 'tempo' AS column_name, CAST(tempo AS DOUBLE) AS x FROM tracks WHERE tempo IS NOT NULL
  UNION ALL SELECT 'time_signature' AS column_name, CAST(time_signature AS DOUBLE) AS x FROM tracks WHERE time_signature IS NOT NULL
),
r AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM l GROUP BY column_name),
b AS (
  SELECT l.column_name,
         CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) END AS bin,
         count(*) AS c
  FROM l JOIN r USING (column_name) GROUP BY 1, 2
),
g AS (SELECT column_name, lo, hi, CAST(bin AS INTEGER) AS bin FROM r, range(1, 11) t(bin))
SELECT g.column_name, g.bin, lo + (g.bin - 1) * ((hi - lo) / 10) AS lower, lo + g.bin * ((hi - lo) / 10) AS upper,
       coalesce(b.c, 0) AS count
FROM g LEFT JOIN b ON b.column_name = g.column_name AND b.bin = g.bin
