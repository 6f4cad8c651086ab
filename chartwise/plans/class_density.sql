-- Gaussian kernel density on a 200-point grid per column and popularity class.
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
l AS (
  SELECT 'follower_count' AS column_name, popularity_class, CAST(follower_count AS DOUBLE) AS x FROM rows WHERE follower_count IS NOT NULL AND popularity_class IS NOT NULL
  UNION ALL SELECT 'danceability' AS column_name, popularity_class, CAST(danceability AS DOUBLE) AS x FROM rows WHERE danceability IS NOT NULL AND popularity_class IS NOT NULL
  UNION ALL SELECT 'energy' AS column_name, popularity_class, CAST(energy AS DOUBLE) AS x FROM rows WHERE energy IS NOT NULL AND popularity_class IS NOT NULL
  UNION ALL SELECT 'loudness' AS column_name, popularity_class, CAST(loudness AS DOUBLE) AS x FROM rows WHERE loudness IS NOT NULL AND popularity_class IS NOT NULL
  UNION ALL SELECT 'tempo' AS column_name, popularity_class, CAST(tempo AS DOUBLE) AS x FROM rows WHERE tempo IS NOT NULL AND popularity_class IS NOT NULL
),
s AS (
  SELECT column_name, popularity_class, count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi,
         stddev_samp(x) * pow(count(*), -0.2) AS h
  FROM l GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
g AS (SELECT column_name, popularity_class, n, h, CAST(p AS INTEGER) AS point,
             (lo - 3 * h) + (p - 1) * ((hi - lo + 6 * h) / 199) AS gx FROM s, range(1, 201) t(p))
SELECT g.column_name, g.popularity_class, g.point, g.gx AS x,
       sum(exp(-(((g.gx - l.x) / g.h) * ((g.gx - l.x) / g.h)) / 2) / (g.h * sqrt(2 * pi()))) / any_value(g.n) AS density
FROM g JOIN l ON l.column_name = g.column_name AND l.popularity_class = g.popularity_class
GROUP BY 1, 2, 3, 4
