-- Rows and share of each label value in the labelled set.
WITH s AS (SELECT artist_id, follower_count AS catalog_follower_ct, CASE WHEN len(string_split(twitter, '/')) >= 4 THEN split_part(split_part(twitter, '/', 4), '?', 1) END AS username FROM artist_socials),
a AS (
  SELECT username, count(name) AS observation_ct, max(tweets) AS tweets, max(following) AS following,
         max(followers) AS followers, max(likes) AS likes,
         max(CASE WHEN regexp_full_match(media, '[0-9]+') THEN TRY_CAST(media AS BIGINT) END) AS media,
         max(verified) AS verified
  FROM twitter WHERE username IN (SELECT username FROM s WHERE username IS NOT NULL)
  GROUP BY username
),
r AS (
  SELECT a.username, s.artist_id, observation_ct, tweets, following, followers, likes, media, verified,
         catalog_follower_ct
  FROM a JOIN s ON s.username = a.username
  WHERE observation_ct IS NOT NULL AND tweets IS NOT NULL AND following IS NOT NULL AND followers IS NOT NULL
    AND likes IS NOT NULL AND media IS NOT NULL AND verified IS NOT NULL AND catalog_follower_ct IS NOT NULL
    AND s.artist_id IS NOT NULL
),
t AS (SELECT quantile_cont(catalog_follower_ct, 0.9) AS t FROM r),
l AS (SELECT r.*, CAST(catalog_follower_ct > t AS INTEGER) AS popular FROM r, t)
SELECT popular, count(*) AS rows, count(*) / (SELECT count(*) FROM l) AS share FROM l GROUP BY popular
