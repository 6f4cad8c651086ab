-- Albums to fetch next: short, before 2020, newest and largest first.
WITH g AS (
  SELECT album_id, max(year) AS year, max(track_count) AS track_count
  FROM albums WHERE track_count < 23 AND year < 2020 GROUP BY album_id
)
SELECT CAST(row_number() OVER (ORDER BY year DESC, track_count DESC, album_id) AS INTEGER) AS rank,
       album_id, year, track_count
FROM g ORDER BY rank LIMIT 200000
