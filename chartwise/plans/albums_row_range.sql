-- Rows 1000 to 1999 of the album table in a stable total order.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY album_id NULLS FIRST, artist_id NULLS FIRST, year NULLS FIRST,
                                  track_count NULLS FIRST, name NULLS FIRST) - 1 AS BIGINT) AS position,
         album_id, artist_id, name, year, track_count
  FROM albums
) WHERE position BETWEEN 1000 AND 1999
