-- Artists with followers and four mean audio features, classed against the truncated p90.
WITH m AS (SELECT artist_id, avg(danceability) AS danceability, avg(energy) AS energy, avg(loudness) AS loudness,
                  avg(tempo) AS tempo FROM tracks GROUP BY artist_id),
f AS (SELECT artist_id, max(follower_count) AS follower_count FROM artist_socials GROUP BY artist_id),
j AS (SELECT f.artist_id, f.follower_count, m.danceability, m.energy, m.loudness, m.tempo
      FROM f JOIN m ON m.artist_id = f.artist_id),
t AS (SELECT trunc(quantile_cont(follower_count, 0.9)) AS t FROM j)
SELECT artist_id, follower_count, danceability, energy, loudness, tempo,
       CASE WHEN follower_count > t THEN 'popular' WHEN follower_count <= t THEN 'not popular' END AS popularity_class
FROM j, t
