-- Mean audio features per artist.
SELECT artist_id, count(*) AS tracks, avg(danceability) AS danceability, avg(energy) AS energy,
       avg(loudness) AS loudness, avg(speechiness) AS speechiness, avg(acousticness) AS acousticness,
       avg(instrumentalness) AS instrumentalness, avg(liveness) AS liveness, avg(valence) AS valence,
       avg(tempo) AS tempo, avg(time_signature) AS time_signature, avg(duration_ms) AS duration_ms
FROM tracks GROUP BY artist_id
