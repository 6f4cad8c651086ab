-- Exact percentiles of duration_ms and tempo over every track row.
WITH l AS (
  SELECT 'duration_ms' AS column_name, CAST(duration_ms AS DOUBLE) AS x FROM tracks WHERE duration_ms IS NOT NULL
  UNION ALL SELECT 'tempo', tempo FROM tracks WHERE tempo IS NOT NULL AND NOT isnan(tempo)
),
v AS (SELECT column_name, quantile_cont(x, [0.25, 0.5, 0.75, 0.85, 0.9, 0.95, 0.99]) AS vs, count(*) AS n
      FROM l GROUP BY column_name)
SELECT column_name, [0.25, 0.5, 0.75, 0.85, 0.9, 0.95, 0.99][i] AS q, CAST(vs[i] AS DOUBLE) AS value, n
FROM v, range(1, 8) r(i)
