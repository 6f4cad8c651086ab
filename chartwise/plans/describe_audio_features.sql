-- Summary statistics of every numeric track column.
WITH l AS (
  UNPIVOT (SELECT CAST(duration_ms AS DOUBLE) AS duration_ms, danceability, energy, CAST(key AS DOUBLE) AS key,
                  loudness, CAST(mode AS DOUBLE) AS mode, speechiness, acousticness, instrumentalness,
                  liveness, valence, tempo, CAST(time_signature AS DOUBLE) AS time_signature FROM tracks)
  ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM l GROUP BY column_name
