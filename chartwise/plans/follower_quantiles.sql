-- Exact interpolated percentiles of per-artist maximum followers.
WITH a AS (SELECT artist_id, max(follower_count) AS f FROM artist_socials GROUP BY artist_id HAVING max(follower_count) IS NOT NULL),
v AS (SELECT quantile_cont(f, [0.85, 0.9, 0.95]) AS vs, count(*) AS n FROM a)
SELECT [0.85, 0.9, 0.95][i] AS q, CAST(vs[i] AS DOUBLE) AS value, n FROM v, range(1, 4) r(i)
