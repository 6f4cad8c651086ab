-- Album rows, total tracks and distinct albums per artist.
SELECT artist_id, count(*) AS albums, CAST(sum(track_count) AS BIGINT) AS total_tracks,
       count(DISTINCT album_id) AS distinct_albums
FROM albums GROUP BY artist_id
