-- Handle of every artist snapshot.
SELECT artist_id, twitter, CASE WHEN len(string_split(twitter, '/')) >= 4 THEN split_part(split_part(twitter, '/', 4), '?', 1) END AS username FROM artist_socials
