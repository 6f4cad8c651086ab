-- Final state: largest follower count and snapshots seen per artist.
SELECT artist_id, max(follower_count) AS follower_count, count(*) AS snapshots FROM artist_socials GROUP BY artist_id
