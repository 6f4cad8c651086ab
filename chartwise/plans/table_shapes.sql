-- Row and column counts of the six tables.
SELECT 'albums' AS table_name, count(*) AS rows, 5 AS columns FROM albums
UNION ALL SELECT 'tracks', count(*), 22 FROM tracks
UNION ALL SELECT 'artist_socials', count(*), 4 FROM artist_socials
UNION ALL SELECT 'twitter', count(*), 17 FROM twitter
UNION ALL SELECT 'album_payloads', count(*), 3 FROM album_payloads
UNION ALL SELECT 'feature_payloads', count(*), 4 FROM feature_payloads
