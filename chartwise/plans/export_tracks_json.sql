-- The track table itself: the JSON round trip must return every row unchanged.
SELECT * FROM tracks
