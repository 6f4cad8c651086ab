-- Pearson matrix over best artist snapshots linked to best account snapshots.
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
SELECT 'follower_count' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, follower_count) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(follower_count, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'followers' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, followers) > 0 AND regr_syy(follower_count, followers) > 0 THEN regr_sxy(follower_count, followers) / sqrt(regr_sxx(follower_count, followers) * regr_syy(follower_count, followers)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, followers) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'following' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, following) > 0 AND regr_syy(follower_count, following) > 0 THEN regr_sxy(follower_count, following) / sqrt(regr_sxx(follower_count, following) * regr_syy(follower_count, following)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, following) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'likes' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, likes) > 0 AND regr_syy(follower_count, likes) > 0 THEN regr_sxy(follower_count, likes) / sqrt(regr_sxx(follower_count, likes) * regr_syy(follower_count, likes)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, likes) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'tweets' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, tweets) > 0 AND regr_syy(follower_count, tweets) > 0 THEN regr_sxy(follower_count, tweets) / sqrt(regr_sxx(follower_count, tweets) * regr_syy(follower_count, tweets)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, tweets) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'verified' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, verified) > 0 AND regr_syy(follower_count, verified) > 0 THEN regr_sxy(follower_count, verified) / sqrt(regr_sxx(follower_count, verified) * regr_syy(follower_count, verified)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, verified) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'followers' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(followers, follower_count) > 0 AND regr_syy(followers, follower_count) > 0 THEN regr_sxy(followers, follower_count) / sqrt(regr_sxx(followers, follower_count) * regr_syy(followers, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(followers, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'followers' AS col_a, 'followers' AS col_b, CAST(CASE WHEN regr_sxx(followers, followers) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(followers, followers) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'followers' AS col_a, 'following' AS col_b, CAST(CASE WHEN regr_sxx(followers, following) > 0 AND regr_syy(followers, following) > 0 THEN regr_sxy(followers, following) / sqrt(regr_sxx(followers, following) * regr_syy(followers, following)) END AS DOUBLE) AS r, CAST(regr_count(followers, following) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'followers' AS col_a, 'likes' AS col_b, CAST(CASE WHEN regr_sxx(followers, likes) > 0 AND regr_syy(followers, likes) > 0 THEN regr_sxy(followers, likes) / sqrt(regr_sxx(followers, likes) * regr_syy(followers, likes)) END AS DOUBLE) AS r, CAST(regr_count(followers, likes) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'followers' AS col_a, 'tweets' AS col_b, CAST(CASE WHEN regr_sxx(followers, tweets) > 0 AND regr_syy(followers, tweets) > 0 THEN regr_sxy(followers, tweets) / sqrt(regr_sxx(followers, tweets) * regr_syy(followers, tweets)) END AS DOUBLE) AS r, CAST(regr_count(followers, tweets) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'followers' AS col_a, 'verified' AS col_b, CAST(CASE WHEN regr_sxx(followers, verified) > 0 AND regr_syy(followers, verified) > 0 THEN regr_sxy(followers, verified) / sqrt(regr_sxx(followers, verified) * regr_syy(followers, verified)) END AS DOUBLE) AS r, CAST(regr_count(followers, verified) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'following' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(following, follower_count) > 0 AND regr_syy(following, follower_count) > 0 THEN regr_sxy(following, follower_count) / sqrt(regr_sxx(following, follower_count) * regr_syy(following, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(following, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'following' AS col_a, 'followers' AS col_b, CAST(CASE WHEN regr_sxx(following, followers) > 0 AND regr_syy(following, followers) > 0 THEN regr_sxy(following, followers) / sqrt(regr_sxx(following, followers) * regr_syy(following, followers)) END AS DOUBLE) AS r, CAST(regr_count(following, followers) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'following' AS col_a, 'following' AS col_b, CAST(CASE WHEN regr_sxx(following, following) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(following, following) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'following' AS col_a, 'likes' AS col_b, CAST(CASE WHEN regr_sxx(following, likes) > 0 AND regr_syy(following, likes) > 0 THEN regr_sxy(following, likes) / sqrt(regr_sxx(following, likes) * regr_syy(following, likes)) END AS DOUBLE) AS r, CAST(regr_count(following, likes) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'following' AS col_a, 'tweets' AS col_b, CAST(CASE WHEN regr_sxx(following, tweets) > 0 AND regr_syy(following, tweets) > 0 THEN regr_sxy(following, tweets) / sqrt(regr_sxx(following, tweets) * regr_syy(following, tweets)) END AS DOUBLE) AS r, CAST(regr_count(following, tweets) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'following' AS col_a, 'verified' AS col_b, CAST(CASE WHEN regr_sxx(following, verified) > 0 AND regr_syy(following, verified) > 0 THEN regr_sxy(following, verified) / sqrt(regr_sxx(following, verified) * regr_syy(following, verified)) END AS DOUBLE) AS r, CAST(regr_count(following, verified) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'likes' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(likes, follower_count) > 0 AND regr_syy(likes, follower_count) > 0 THEN regr_sxy(likes, follower_count) / sqrt(regr_sxx(likes, follower_count) * regr_syy(likes, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(likes, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'likes' AS col_a, 'followers' AS col_b, CAST(CASE WHEN regr_sxx(likes, followers) > 0 AND regr_syy(likes, followers) > 0 THEN regr_sxy(likes, followers) / sqrt(regr_sxx(likes, followers) * regr_syy(likes, followers)) END AS DOUBLE) AS r, CAST(regr_count(likes, followers) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'likes' AS col_a, 'following' AS col_b, CAST(CASE WHEN regr_sxx(likes, following) > 0 AND regr_syy(likes, following) > 0 THEN regr_sxy(likes, following) / sqrt(regr_sxx(likes, following) * regr_syy(likes, following)) END AS DOUBLE) AS r, CAST(regr_count(likes, following) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'likes' AS col_a, 'likes' AS col_b, CAST(CASE WHEN regr_sxx(likes, likes) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(likes, likes) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'likes' AS col_a, 'tweets' AS col_b, CAST(CASE WHEN regr_sxx(likes, tweets) > 0 AND regr_syy(likes, tweets) > 0 THEN regr_sxy(likes, tweets) / sqrt(regr_sxx(likes, tweets) * regr_syy(likes, tweets)) END AS DOUBLE) AS r, CAST(regr_count(likes, tweets) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'likes' AS col_a, 'verified' AS col_b, CAST(CASE WHEN regr_sxx(likes, verified) > 0 AND regr_syy(likes, verified) > 0 THEN regr_sxy(likes, verified) / sqrt(regr_sxx(likes, verified) * regr_syy(likes, verified)) END AS DOUBLE) AS r, CAST(regr_count(likes, verified) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tweets' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(tweets, follower_count) > 0 AND regr_syy(tweets, follower_count) > 0 THEN regr_sxy(tweets, follower_count) / sqrt(regr_sxx(tweets, follower_count) * regr_syy(tweets, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(tweets, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tweets' AS col_a, 'followers' AS col_b, CAST(CASE WHEN regr_sxx(tweets, followers) > 0 AND regr_syy(tweets, followers) > 0 THEN regr_sxy(tweets, followers) / sqrt(regr_sxx(tweets, followers) * regr_syy(tweets, followers)) END AS DOUBLE) AS r, CAST(regr_count(tweets, followers) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tweets' AS col_a, 'following' AS col_b, CAST(CASE WHEN regr_sxx(tweets, following) > 0 AND regr_syy(tweets, following) > 0 THEN regr_sxy(tweets, following) / sqrt(regr_sxx(tweets, following) * regr_syy(tweets, following)) END AS DOUBLE) AS r, CAST(regr_count(tweets, following) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tweets' AS col_a, 'likes' AS col_b, CAST(CASE WHEN regr_sxx(tweets, likes) > 0 AND regr_syy(tweets, likes) > 0 THEN regr_sxy(tweets, likes) / sqrt(regr_sxx(tweets, likes) * regr_syy(tweets, likes)) END AS DOUBLE) AS r, CAST(regr_count(tweets, likes) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tweets' AS col_a, 'tweets' AS col_b, CAST(CASE WHEN regr_sxx(tweets, tweets) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(tweets, tweets) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tweets' AS col_a, 'verified' AS col_b, CAST(CASE WHEN regr_sxx(tweets, verified) > 0 AND regr_syy(tweets, verified) > 0 THEN regr_sxy(tweets, verified) / sqrt(regr_sxx(tweets, verified) * regr_syy(tweets, verified)) END AS DOUBLE) AS r, CAST(regr_count(tweets, verified) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'verified' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(verified, follower_count) > 0 AND regr_syy(verified, follower_count) > 0 THEN regr_sxy(verified, follower_count) / sqrt(regr_sxx(verified, follower_count) * regr_syy(verified, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(verified, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'verified' AS col_a, 'followers' AS col_b, CAST(CASE WHEN regr_sxx(verified, followers) > 0 AND regr_syy(verified, followers) > 0 THEN regr_sxy(verified, followers) / sqrt(regr_sxx(verified, followers) * regr_syy(verified, followers)) END AS DOUBLE) AS r, CAST(regr_count(verified, followers) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'verified' AS col_a, 'following' AS col_b, CAST(CASE WHEN regr_sxx(verified, following) > 0 AND regr_syy(verified, following) > 0 THEN regr_sxy(verified, following) / sqrt(regr_sxx(verified, following) * regr_syy(verified, following)) END AS DOUBLE) AS r, CAST(regr_count(verified, following) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'verified' AS col_a, 'likes' AS col_b, CAST(CASE WHEN regr_sxx(verified, likes) > 0 AND regr_syy(verified, likes) > 0 THEN regr_sxy(verified, likes) / sqrt(regr_sxx(verified, likes) * regr_syy(verified, likes)) END AS DOUBLE) AS r, CAST(regr_count(verified, likes) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'verified' AS col_a, 'tweets' AS col_b, CAST(CASE WHEN regr_sxx(verified, tweets) > 0 AND regr_syy(verified, tweets) > 0 THEN regr_sxy(verified, tweets) / sqrt(regr_sxx(verified, tweets) * regr_syy(verified, tweets)) END AS DOUBLE) AS r, CAST(regr_count(verified, tweets) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'verified' AS col_a, 'verified' AS col_b, CAST(CASE WHEN regr_sxx(verified, verified) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(verified, verified) AS BIGINT) AS n FROM j
