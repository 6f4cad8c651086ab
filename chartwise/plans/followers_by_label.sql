-- Per label: distinct artists and tracks, and the mean of each artist's largest follower count.
WITH f AS (SELECT artist_id, max(follower_count) AS follower_count FROM artist_socials GROUP BY artist_id),
a AS (
  SELECT p.label, count(*) AS artists, avg(f.follower_count) AS mean_followers
  FROM (SELECT DISTINCT label, artist_id FROM tracks WHERE artist_id IS NOT NULL) p LEFT JOIN f USING (artist_id)
  GROUP BY p.label
)
SELECT l.label, coalesce(a.artists, 0) AS artists, l.tracks, a.mean_followers
FROM (SELECT label, count(DISTINCT track_id) AS tracks FROM tracks GROUP BY label) l
LEFT JOIN a ON a.label IS NOT DISTINCT FROM l.label
