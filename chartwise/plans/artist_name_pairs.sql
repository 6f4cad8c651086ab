-- Distinct artist id and name pairs with names per artist.
WITH p AS (SELECT artist_id, artist_name, count(*) AS tracks FROM tracks GROUP BY artist_id, artist_name)
SELECT artist_id, artist_name, tracks, count(*) OVER (PARTITION BY artist_id) AS names_for_artist FROM p
