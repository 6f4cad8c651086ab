-- Rank correlation of each driver with followers, and its medians by popularity.
WITH s AS (SELECT artist_id, max(follower_count) AS y, min(CASE WHEN len(string_split(twitter, '/')) >= 4 THEN split_part(split_part(twitter, '/', 4), '?', 1) END) AS handle
           FROM artist_socials GROUP BY artist_id HAVING max(follower_count) IS NOT NULL),
p AS (SELECT quantile_cont(y, 0.9) AS cut FROM s),
c AS (SELECT username, max(tweets) AS tweets, max(following) AS following, max(followers) AS followers, max(likes) AS likes,
             max(CASE WHEN regexp_full_match(media, '[0-9]+') THEN TRY_CAST(media AS BIGINT) END) AS media, max(verified) AS verified
      FROM twitter WHERE username IS NOT NULL GROUP BY username),
t AS (SELECT artist_id, sum(track_count) AS total_tracks FROM albums GROUP BY artist_id),
m AS (SELECT artist_id, round(avg(danceability), 9) AS danceability, round(avg(energy), 9) AS energy, round(avg(loudness), 9) AS loudness,
             round(avg(speechiness), 9) AS speechiness, round(avg(acousticness), 9) AS acousticness,
             round(avg(instrumentalness), 9) AS instrumentalness, round(avg(liveness), 9) AS liveness, round(avg(valence), 9) AS valence,
             round(avg(tempo), 9) AS tempo, round(avg(time_signature), 9) AS time_signature, round(avg(duration_ms), 9) AS duration_ms
      FROM tracks GROUP BY artist_id),
w AS (SELECT y, y > cut AS popular, CAST(total_tracks AS DOUBLE) AS total_tracks,
             CAST(COLUMNS(c.* EXCLUDE (username)) AS DOUBLE), CAST(COLUMNS(m.* EXCLUDE (artist_id)) AS DOUBLE)
      FROM s CROSS JOIN p LEFT JOIN c ON c.username = s.handle LEFT JOIN t USING (artist_id) LEFT JOIN m ON m.artist_id = s.artist_id),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (y, popular)) INTO NAME driver VALUE x),
r AS (SELECT *, rank() OVER (PARTITION BY driver ORDER BY x) + (count(*) OVER (PARTITION BY driver, x) - 1) / 2 AS rx,
             rank() OVER (PARTITION BY driver ORDER BY y) + (count(*) OVER (PARTITION BY driver, y) - 1) / 2 AS ry FROM l)
SELECT driver, count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS rank_r,
       median(x) FILTER (popular) AS median_popular, median(x) FILTER (NOT popular) AS median_other
FROM r GROUP BY driver
