-- Artists strictly above the p90 of per-artist maximum followers.
WITH a AS (SELECT artist_id, max(follower_count) AS f FROM artist_socials GROUP BY artist_id HAVING max(follower_count) IS NOT NULL),
t AS (SELECT quantile_cont(f, 0.9) AS t FROM a)
SELECT artist_id, f AS follower_count, CAST(t AS DOUBLE) AS threshold FROM a, t WHERE f > t
