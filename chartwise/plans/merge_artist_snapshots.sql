-- One row per artist: largest follower count, snapshots seen, largest links.
SELECT artist_id, max(follower_count) AS follower_count, count(*) AS snapshots,
       max(twitter) AS twitter, max(instagram) AS instagram
FROM artist_socials GROUP BY artist_id
