-- Artists, snapshots, accounts and account rows per non-null handle.
WITH s AS (SELECT artist_id, CASE WHEN len(string_split(twitter, '/')) >= 4 THEN split_part(split_part(twitter, '/', 4), '?', 1) END AS handle FROM artist_socials),
a AS (SELECT handle, count(DISTINCT artist_id) AS artists, count(*) AS snapshots FROM s WHERE handle IS NOT NULL GROUP BY handle),
b AS (SELECT username, count(DISTINCT id) AS accounts, count(*) AS account_rows FROM twitter WHERE username IS NOT NULL GROUP BY username)
SELECT handle, artists, snapshots, coalesce(accounts, 0) AS accounts, coalesce(account_rows, 0) AS account_rows
FROM a LEFT JOIN b ON b.username = a.handle
