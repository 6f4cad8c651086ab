-- Artists per word of their account's bios, and how much commoner popular ones are among them than among all.
WITH s AS (SELECT artist_id, max(follower_count) AS f, min(CASE WHEN len(string_split(twitter, '/')) >= 4 THEN split_part(split_part(twitter, '/', 4), '?', 1) END) AS handle
           FROM artist_socials GROUP BY artist_id HAVING max(follower_count) IS NOT NULL),
a AS (SELECT artist_id, handle, f > (SELECT quantile_cont(f, 0.9) FROM s) AS popular FROM s
      WHERE handle IN (SELECT username FROM twitter WHERE username IS NOT NULL AND bio IS NOT NULL)),
w AS (SELECT DISTINCT username, lower(unnest(regexp_extract_all(bio, '[\p{L}\p{Nd}]+'))) AS word FROM twitter WHERE bio IS NOT NULL)
SELECT word, count(*) AS artists, count(*) FILTER (popular) AS popular_artists,
       (count(*) FILTER (popular) / count(*)) / nullif((SELECT count(*) FILTER (popular) / count(*) FROM a), 0) AS lift
FROM a JOIN w ON w.username = a.handle GROUP BY word
