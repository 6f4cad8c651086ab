-- Linked rows per verification value: count, mean and exact quartiles of artist followers.
WITH s AS (
  SELECT artist_id, follower_count, twitter FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY follower_count DESC NULLS FIRST, twitter DESC NULLS LAST) AS rn FROM artist_socials) WHERE rn = 1
),
a AS (SELECT artist_id, follower_count, CASE WHEN len(string_split(twitter, '/')) >= 4 THEN split_part(split_part(twitter, '/', 4), '?', 1) END AS handle FROM s),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY followers DESC NULLS FIRST, username DESC NULLS LAST, following DESC NULLS LAST, likes DESC NULLS LAST, tweets DESC NULLS LAST, verified DESC NULLS LAST) AS rn FROM twitter) WHERE rn = 1
),
j AS (
  SELECT a.follower_count, b.followers, b.following, b.likes, b.tweets, b.verified
  FROM a JOIN b ON b.username = a.handle
  WHERE a.handle IS NOT NULL AND b.username IS NOT NULL AND b.followers IS NOT NULL AND b.following IS NOT NULL
    AND b.likes IS NOT NULL AND b.tweets IS NOT NULL AND b.verified IS NOT NULL
)
SELECT verified, count(*) AS rows, avg(follower_count) AS mean_followers,
       quantile_cont(follower_count, 0.25) AS p25, quantile_cont(follower_count, 0.5) AS p50,
       quantile_cont(follower_count, 0.75) AS p75
FROM j GROUP BY verified
