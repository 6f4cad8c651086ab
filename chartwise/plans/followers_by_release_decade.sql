-- Artists by the decade of their earliest dated album: count, mean followers,
-- and how many are above the population's 90th percentile of followers.
WITH d AS (SELECT artist_id, min(year - year % 10) AS debut_decade
           FROM albums WHERE year > 0 AND artist_id IS NOT NULL GROUP BY artist_id),
f AS (SELECT artist_id, max(follower_count) AS follower_count FROM artist_socials GROUP BY artist_id),
p AS (SELECT d.debut_decade, f.follower_count FROM d JOIN f ON f.artist_id = d.artist_id
      WHERE f.follower_count IS NOT NULL),
t AS (SELECT quantile_cont(follower_count, 0.9) AS p90 FROM p)
SELECT debut_decade, count(*) AS artists, avg(follower_count) AS mean_followers,
       count(*) FILTER (WHERE follower_count > t.p90) AS popular_artists,
       count(*) FILTER (WHERE follower_count > t.p90) / count(*) AS popular_share
FROM p, t GROUP BY debut_decade, t.p90
