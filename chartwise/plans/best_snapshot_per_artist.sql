-- Per artist the snapshot with the largest follower count, null first; ties to the largest links.
SELECT artist_id, follower_count, twitter, instagram FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY follower_count DESC NULLS FIRST, twitter DESC NULLS LAST, instagram DESC NULLS LAST) AS rn FROM artist_socials)
WHERE rn = 1
