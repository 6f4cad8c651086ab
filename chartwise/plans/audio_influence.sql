-- Pearson matrix of artist followers and mean audio features.
WITH m AS (SELECT artist_id, avg(danceability) AS danceability, avg(energy) AS energy, avg(loudness) AS loudness, avg(speechiness) AS speechiness, avg(acousticness) AS acousticness, avg(instrumentalness) AS instrumentalness, avg(liveness) AS liveness, avg(valence) AS valence, avg(tempo) AS tempo, avg(time_signature) AS time_signature, avg(duration_ms) AS duration_ms FROM tracks GROUP BY artist_id),
f AS (SELECT artist_id, max(follower_count) AS follower_count FROM artist_socials GROUP BY artist_id),
j AS (SELECT f.follower_count, m.* FROM f JOIN m ON m.artist_id = f.artist_id)
SELECT 'follower_count' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, follower_count) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(follower_count, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, danceability) > 0 AND regr_syy(follower_count, danceability) > 0 THEN regr_sxy(follower_count, danceability) / sqrt(regr_sxx(follower_count, danceability) * regr_syy(follower_count, danceability)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, energy) > 0 AND regr_syy(follower_count, energy) > 0 THEN regr_sxy(follower_count, energy) / sqrt(regr_sxx(follower_count, energy) * regr_syy(follower_count, energy)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, loudness) > 0 AND regr_syy(follower_count, loudness) > 0 THEN regr_sxy(follower_count, loudness) / sqrt(regr_sxx(follower_count, loudness) * regr_syy(follower_count, loudness)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, speechiness) > 0 AND regr_syy(follower_count, speechiness) > 0 THEN regr_sxy(follower_count, speechiness) / sqrt(regr_sxx(follower_count, speechiness) * regr_syy(follower_count, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, acousticness) > 0 AND regr_syy(follower_count, acousticness) > 0 THEN regr_sxy(follower_count, acousticness) / sqrt(regr_sxx(follower_count, acousticness) * regr_syy(follower_count, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, instrumentalness) > 0 AND regr_syy(follower_count, instrumentalness) > 0 THEN regr_sxy(follower_count, instrumentalness) / sqrt(regr_sxx(follower_count, instrumentalness) * regr_syy(follower_count, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, liveness) > 0 AND regr_syy(follower_count, liveness) > 0 THEN regr_sxy(follower_count, liveness) / sqrt(regr_sxx(follower_count, liveness) * regr_syy(follower_count, liveness)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, valence) > 0 AND regr_syy(follower_count, valence) > 0 THEN regr_sxy(follower_count, valence) / sqrt(regr_sxx(follower_count, valence) * regr_syy(follower_count, valence)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, tempo) > 0 AND regr_syy(follower_count, tempo) > 0 THEN regr_sxy(follower_count, tempo) / sqrt(regr_sxx(follower_count, tempo) * regr_syy(follower_count, tempo)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, time_signature) > 0 AND regr_syy(follower_count, time_signature) > 0 THEN regr_sxy(follower_count, time_signature) / sqrt(regr_sxx(follower_count, time_signature) * regr_syy(follower_count, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'follower_count' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(follower_count, duration_ms) > 0 AND regr_syy(follower_count, duration_ms) > 0 THEN regr_sxy(follower_count, duration_ms) / sqrt(regr_sxx(follower_count, duration_ms) * regr_syy(follower_count, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(follower_count, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(danceability, follower_count) > 0 AND regr_syy(danceability, follower_count) > 0 THEN regr_sxy(danceability, follower_count) / sqrt(regr_sxx(danceability, follower_count) * regr_syy(danceability, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(danceability, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(danceability, danceability) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(danceability, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(danceability, energy) > 0 AND regr_syy(danceability, energy) > 0 THEN regr_sxy(danceability, energy) / sqrt(regr_sxx(danceability, energy) * regr_syy(danceability, energy)) END AS DOUBLE) AS r, CAST(regr_count(danceability, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(danceability, loudness) > 0 AND regr_syy(danceability, loudness) > 0 THEN regr_sxy(danceability, loudness) / sqrt(regr_sxx(danceability, loudness) * regr_syy(danceability, loudness)) END AS DOUBLE) AS r, CAST(regr_count(danceability, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(danceability, speechiness) > 0 AND regr_syy(danceability, speechiness) > 0 THEN regr_sxy(danceability, speechiness) / sqrt(regr_sxx(danceability, speechiness) * regr_syy(danceability, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(danceability, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(danceability, acousticness) > 0 AND regr_syy(danceability, acousticness) > 0 THEN regr_sxy(danceability, acousticness) / sqrt(regr_sxx(danceability, acousticness) * regr_syy(danceability, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(danceability, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(danceability, instrumentalness) > 0 AND regr_syy(danceability, instrumentalness) > 0 THEN regr_sxy(danceability, instrumentalness) / sqrt(regr_sxx(danceability, instrumentalness) * regr_syy(danceability, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(danceability, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(danceability, liveness) > 0 AND regr_syy(danceability, liveness) > 0 THEN regr_sxy(danceability, liveness) / sqrt(regr_sxx(danceability, liveness) * regr_syy(danceability, liveness)) END AS DOUBLE) AS r, CAST(regr_count(danceability, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(danceability, valence) > 0 AND regr_syy(danceability, valence) > 0 THEN regr_sxy(danceability, valence) / sqrt(regr_sxx(danceability, valence) * regr_syy(danceability, valence)) END AS DOUBLE) AS r, CAST(regr_count(danceability, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(danceability, tempo) > 0 AND regr_syy(danceability, tempo) > 0 THEN regr_sxy(danceability, tempo) / sqrt(regr_sxx(danceability, tempo) * regr_syy(danceability, tempo)) END AS DOUBLE) AS r, CAST(regr_count(danceability, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(danceability, time_signature) > 0 AND regr_syy(danceability, time_signature) > 0 THEN regr_sxy(danceability, time_signature) / sqrt(regr_sxx(danceability, time_signature) * regr_syy(danceability, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(danceability, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'danceability' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(danceability, duration_ms) > 0 AND regr_syy(danceability, duration_ms) > 0 THEN regr_sxy(danceability, duration_ms) / sqrt(regr_sxx(danceability, duration_ms) * regr_syy(danceability, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(danceability, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(energy, follower_count) > 0 AND regr_syy(energy, follower_count) > 0 THEN regr_sxy(energy, follower_count) / sqrt(regr_sxx(energy, follower_count) * regr_syy(energy, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(energy, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(energy, danceability) > 0 AND regr_syy(energy, danceability) > 0 THEN regr_sxy(energy, danceability) / sqrt(regr_sxx(energy, danceability) * regr_syy(energy, danceability)) END AS DOUBLE) AS r, CAST(regr_count(energy, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(energy, energy) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(energy, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(energy, loudness) > 0 AND regr_syy(energy, loudness) > 0 THEN regr_sxy(energy, loudness) / sqrt(regr_sxx(energy, loudness) * regr_syy(energy, loudness)) END AS DOUBLE) AS r, CAST(regr_count(energy, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(energy, speechiness) > 0 AND regr_syy(energy, speechiness) > 0 THEN regr_sxy(energy, speechiness) / sqrt(regr_sxx(energy, speechiness) * regr_syy(energy, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(energy, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(energy, acousticness) > 0 AND regr_syy(energy, acousticness) > 0 THEN regr_sxy(energy, acousticness) / sqrt(regr_sxx(energy, acousticness) * regr_syy(energy, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(energy, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(energy, instrumentalness) > 0 AND regr_syy(energy, instrumentalness) > 0 THEN regr_sxy(energy, instrumentalness) / sqrt(regr_sxx(energy, instrumentalness) * regr_syy(energy, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(energy, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(energy, liveness) > 0 AND regr_syy(energy, liveness) > 0 THEN regr_sxy(energy, liveness) / sqrt(regr_sxx(energy, liveness) * regr_syy(energy, liveness)) END AS DOUBLE) AS r, CAST(regr_count(energy, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(energy, valence) > 0 AND regr_syy(energy, valence) > 0 THEN regr_sxy(energy, valence) / sqrt(regr_sxx(energy, valence) * regr_syy(energy, valence)) END AS DOUBLE) AS r, CAST(regr_count(energy, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(energy, tempo) > 0 AND regr_syy(energy, tempo) > 0 THEN regr_sxy(energy, tempo) / sqrt(regr_sxx(energy, tempo) * regr_syy(energy, tempo)) END AS DOUBLE) AS r, CAST(regr_count(energy, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(energy, time_signature) > 0 AND regr_syy(energy, time_signature) > 0 THEN regr_sxy(energy, time_signature) / sqrt(regr_sxx(energy, time_signature) * regr_syy(energy, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(energy, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'energy' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(energy, duration_ms) > 0 AND regr_syy(energy, duration_ms) > 0 THEN regr_sxy(energy, duration_ms) / sqrt(regr_sxx(energy, duration_ms) * regr_syy(energy, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(energy, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(loudness, follower_count) > 0 AND regr_syy(loudness, follower_count) > 0 THEN regr_sxy(loudness, follower_count) / sqrt(regr_sxx(loudness, follower_count) * regr_syy(loudness, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(loudness, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(loudness, danceability) > 0 AND regr_syy(loudness, danceability) > 0 THEN regr_sxy(loudness, danceability) / sqrt(regr_sxx(loudness, danceability) * regr_syy(loudness, danceability)) END AS DOUBLE) AS r, CAST(regr_count(loudness, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(loudness, energy) > 0 AND regr_syy(loudness, energy) > 0 THEN regr_sxy(loudness, energy) / sqrt(regr_sxx(loudness, energy) * regr_syy(loudness, energy)) END AS DOUBLE) AS r, CAST(regr_count(loudness, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(loudness, loudness) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(loudness, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(loudness, speechiness) > 0 AND regr_syy(loudness, speechiness) > 0 THEN regr_sxy(loudness, speechiness) / sqrt(regr_sxx(loudness, speechiness) * regr_syy(loudness, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(loudness, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(loudness, acousticness) > 0 AND regr_syy(loudness, acousticness) > 0 THEN regr_sxy(loudness, acousticness) / sqrt(regr_sxx(loudness, acousticness) * regr_syy(loudness, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(loudness, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(loudness, instrumentalness) > 0 AND regr_syy(loudness, instrumentalness) > 0 THEN regr_sxy(loudness, instrumentalness) / sqrt(regr_sxx(loudness, instrumentalness) * regr_syy(loudness, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(loudness, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(loudness, liveness) > 0 AND regr_syy(loudness, liveness) > 0 THEN regr_sxy(loudness, liveness) / sqrt(regr_sxx(loudness, liveness) * regr_syy(loudness, liveness)) END AS DOUBLE) AS r, CAST(regr_count(loudness, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(loudness, valence) > 0 AND regr_syy(loudness, valence) > 0 THEN regr_sxy(loudness, valence) / sqrt(regr_sxx(loudness, valence) * regr_syy(loudness, valence)) END AS DOUBLE) AS r, CAST(regr_count(loudness, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(loudness, tempo) > 0 AND regr_syy(loudness, tempo) > 0 THEN regr_sxy(loudness, tempo) / sqrt(regr_sxx(loudness, tempo) * regr_syy(loudness, tempo)) END AS DOUBLE) AS r, CAST(regr_count(loudness, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(loudness, time_signature) > 0 AND regr_syy(loudness, time_signature) > 0 THEN regr_sxy(loudness, time_signature) / sqrt(regr_sxx(loudness, time_signature) * regr_syy(loudness, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(loudness, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'loudness' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(loudness, duration_ms) > 0 AND regr_syy(loudness, duration_ms) > 0 THEN regr_sxy(loudness, duration_ms) / sqrt(regr_sxx(loudness, duration_ms) * regr_syy(loudness, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(loudness, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, follower_count) > 0 AND regr_syy(speechiness, follower_count) > 0 THEN regr_sxy(speechiness, follower_count) / sqrt(regr_sxx(speechiness, follower_count) * regr_syy(speechiness, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, danceability) > 0 AND regr_syy(speechiness, danceability) > 0 THEN regr_sxy(speechiness, danceability) / sqrt(regr_sxx(speechiness, danceability) * regr_syy(speechiness, danceability)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, energy) > 0 AND regr_syy(speechiness, energy) > 0 THEN regr_sxy(speechiness, energy) / sqrt(regr_sxx(speechiness, energy) * regr_syy(speechiness, energy)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, loudness) > 0 AND regr_syy(speechiness, loudness) > 0 THEN regr_sxy(speechiness, loudness) / sqrt(regr_sxx(speechiness, loudness) * regr_syy(speechiness, loudness)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, speechiness) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(speechiness, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, acousticness) > 0 AND regr_syy(speechiness, acousticness) > 0 THEN regr_sxy(speechiness, acousticness) / sqrt(regr_sxx(speechiness, acousticness) * regr_syy(speechiness, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, instrumentalness) > 0 AND regr_syy(speechiness, instrumentalness) > 0 THEN regr_sxy(speechiness, instrumentalness) / sqrt(regr_sxx(speechiness, instrumentalness) * regr_syy(speechiness, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, liveness) > 0 AND regr_syy(speechiness, liveness) > 0 THEN regr_sxy(speechiness, liveness) / sqrt(regr_sxx(speechiness, liveness) * regr_syy(speechiness, liveness)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, valence) > 0 AND regr_syy(speechiness, valence) > 0 THEN regr_sxy(speechiness, valence) / sqrt(regr_sxx(speechiness, valence) * regr_syy(speechiness, valence)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, tempo) > 0 AND regr_syy(speechiness, tempo) > 0 THEN regr_sxy(speechiness, tempo) / sqrt(regr_sxx(speechiness, tempo) * regr_syy(speechiness, tempo)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, time_signature) > 0 AND regr_syy(speechiness, time_signature) > 0 THEN regr_sxy(speechiness, time_signature) / sqrt(regr_sxx(speechiness, time_signature) * regr_syy(speechiness, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'speechiness' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(speechiness, duration_ms) > 0 AND regr_syy(speechiness, duration_ms) > 0 THEN regr_sxy(speechiness, duration_ms) / sqrt(regr_sxx(speechiness, duration_ms) * regr_syy(speechiness, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(speechiness, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, follower_count) > 0 AND regr_syy(acousticness, follower_count) > 0 THEN regr_sxy(acousticness, follower_count) / sqrt(regr_sxx(acousticness, follower_count) * regr_syy(acousticness, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, danceability) > 0 AND regr_syy(acousticness, danceability) > 0 THEN regr_sxy(acousticness, danceability) / sqrt(regr_sxx(acousticness, danceability) * regr_syy(acousticness, danceability)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, energy) > 0 AND regr_syy(acousticness, energy) > 0 THEN regr_sxy(acousticness, energy) / sqrt(regr_sxx(acousticness, energy) * regr_syy(acousticness, energy)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, loudness) > 0 AND regr_syy(acousticness, loudness) > 0 THEN regr_sxy(acousticness, loudness) / sqrt(regr_sxx(acousticness, loudness) * regr_syy(acousticness, loudness)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, speechiness) > 0 AND regr_syy(acousticness, speechiness) > 0 THEN regr_sxy(acousticness, speechiness) / sqrt(regr_sxx(acousticness, speechiness) * regr_syy(acousticness, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, acousticness) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(acousticness, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, instrumentalness) > 0 AND regr_syy(acousticness, instrumentalness) > 0 THEN regr_sxy(acousticness, instrumentalness) / sqrt(regr_sxx(acousticness, instrumentalness) * regr_syy(acousticness, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, liveness) > 0 AND regr_syy(acousticness, liveness) > 0 THEN regr_sxy(acousticness, liveness) / sqrt(regr_sxx(acousticness, liveness) * regr_syy(acousticness, liveness)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, valence) > 0 AND regr_syy(acousticness, valence) > 0 THEN regr_sxy(acousticness, valence) / sqrt(regr_sxx(acousticness, valence) * regr_syy(acousticness, valence)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, tempo) > 0 AND regr_syy(acousticness, tempo) > 0 THEN regr_sxy(acousticness, tempo) / sqrt(regr_sxx(acousticness, tempo) * regr_syy(acousticness, tempo)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, time_signature) > 0 AND regr_syy(acousticness, time_signature) > 0 THEN regr_sxy(acousticness, time_signature) / sqrt(regr_sxx(acousticness, time_signature) * regr_syy(acousticness, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'acousticness' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(acousticness, duration_ms) > 0 AND regr_syy(acousticness, duration_ms) > 0 THEN regr_sxy(acousticness, duration_ms) / sqrt(regr_sxx(acousticness, duration_ms) * regr_syy(acousticness, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(acousticness, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, follower_count) > 0 AND regr_syy(instrumentalness, follower_count) > 0 THEN regr_sxy(instrumentalness, follower_count) / sqrt(regr_sxx(instrumentalness, follower_count) * regr_syy(instrumentalness, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, danceability) > 0 AND regr_syy(instrumentalness, danceability) > 0 THEN regr_sxy(instrumentalness, danceability) / sqrt(regr_sxx(instrumentalness, danceability) * regr_syy(instrumentalness, danceability)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, energy) > 0 AND regr_syy(instrumentalness, energy) > 0 THEN regr_sxy(instrumentalness, energy) / sqrt(regr_sxx(instrumentalness, energy) * regr_syy(instrumentalness, energy)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, loudness) > 0 AND regr_syy(instrumentalness, loudness) > 0 THEN regr_sxy(instrumentalness, loudness) / sqrt(regr_sxx(instrumentalness, loudness) * regr_syy(instrumentalness, loudness)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, speechiness) > 0 AND regr_syy(instrumentalness, speechiness) > 0 THEN regr_sxy(instrumentalness, speechiness) / sqrt(regr_sxx(instrumentalness, speechiness) * regr_syy(instrumentalness, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, acousticness) > 0 AND regr_syy(instrumentalness, acousticness) > 0 THEN regr_sxy(instrumentalness, acousticness) / sqrt(regr_sxx(instrumentalness, acousticness) * regr_syy(instrumentalness, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, instrumentalness) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, liveness) > 0 AND regr_syy(instrumentalness, liveness) > 0 THEN regr_sxy(instrumentalness, liveness) / sqrt(regr_sxx(instrumentalness, liveness) * regr_syy(instrumentalness, liveness)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, valence) > 0 AND regr_syy(instrumentalness, valence) > 0 THEN regr_sxy(instrumentalness, valence) / sqrt(regr_sxx(instrumentalness, valence) * regr_syy(instrumentalness, valence)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, tempo) > 0 AND regr_syy(instrumentalness, tempo) > 0 THEN regr_sxy(instrumentalness, tempo) / sqrt(regr_sxx(instrumentalness, tempo) * regr_syy(instrumentalness, tempo)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, time_signature) > 0 AND regr_syy(instrumentalness, time_signature) > 0 THEN regr_sxy(instrumentalness, time_signature) / sqrt(regr_sxx(instrumentalness, time_signature) * regr_syy(instrumentalness, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'instrumentalness' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(instrumentalness, duration_ms) > 0 AND regr_syy(instrumentalness, duration_ms) > 0 THEN regr_sxy(instrumentalness, duration_ms) / sqrt(regr_sxx(instrumentalness, duration_ms) * regr_syy(instrumentalness, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(instrumentalness, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(liveness, follower_count) > 0 AND regr_syy(liveness, follower_count) > 0 THEN regr_sxy(liveness, follower_count) / sqrt(regr_sxx(liveness, follower_count) * regr_syy(liveness, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(liveness, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(liveness, danceability) > 0 AND regr_syy(liveness, danceability) > 0 THEN regr_sxy(liveness, danceability) / sqrt(regr_sxx(liveness, danceability) * regr_syy(liveness, danceability)) END AS DOUBLE) AS r, CAST(regr_count(liveness, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(liveness, energy) > 0 AND regr_syy(liveness, energy) > 0 THEN regr_sxy(liveness, energy) / sqrt(regr_sxx(liveness, energy) * regr_syy(liveness, energy)) END AS DOUBLE) AS r, CAST(regr_count(liveness, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(liveness, loudness) > 0 AND regr_syy(liveness, loudness) > 0 THEN regr_sxy(liveness, loudness) / sqrt(regr_sxx(liveness, loudness) * regr_syy(liveness, loudness)) END AS DOUBLE) AS r, CAST(regr_count(liveness, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(liveness, speechiness) > 0 AND regr_syy(liveness, speechiness) > 0 THEN regr_sxy(liveness, speechiness) / sqrt(regr_sxx(liveness, speechiness) * regr_syy(liveness, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(liveness, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(liveness, acousticness) > 0 AND regr_syy(liveness, acousticness) > 0 THEN regr_sxy(liveness, acousticness) / sqrt(regr_sxx(liveness, acousticness) * regr_syy(liveness, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(liveness, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(liveness, instrumentalness) > 0 AND regr_syy(liveness, instrumentalness) > 0 THEN regr_sxy(liveness, instrumentalness) / sqrt(regr_sxx(liveness, instrumentalness) * regr_syy(liveness, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(liveness, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(liveness, liveness) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(liveness, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(liveness, valence) > 0 AND regr_syy(liveness, valence) > 0 THEN regr_sxy(liveness, valence) / sqrt(regr_sxx(liveness, valence) * regr_syy(liveness, valence)) END AS DOUBLE) AS r, CAST(regr_count(liveness, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(liveness, tempo) > 0 AND regr_syy(liveness, tempo) > 0 THEN regr_sxy(liveness, tempo) / sqrt(regr_sxx(liveness, tempo) * regr_syy(liveness, tempo)) END AS DOUBLE) AS r, CAST(regr_count(liveness, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(liveness, time_signature) > 0 AND regr_syy(liveness, time_signature) > 0 THEN regr_sxy(liveness, time_signature) / sqrt(regr_sxx(liveness, time_signature) * regr_syy(liveness, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(liveness, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'liveness' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(liveness, duration_ms) > 0 AND regr_syy(liveness, duration_ms) > 0 THEN regr_sxy(liveness, duration_ms) / sqrt(regr_sxx(liveness, duration_ms) * regr_syy(liveness, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(liveness, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(valence, follower_count) > 0 AND regr_syy(valence, follower_count) > 0 THEN regr_sxy(valence, follower_count) / sqrt(regr_sxx(valence, follower_count) * regr_syy(valence, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(valence, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(valence, danceability) > 0 AND regr_syy(valence, danceability) > 0 THEN regr_sxy(valence, danceability) / sqrt(regr_sxx(valence, danceability) * regr_syy(valence, danceability)) END AS DOUBLE) AS r, CAST(regr_count(valence, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(valence, energy) > 0 AND regr_syy(valence, energy) > 0 THEN regr_sxy(valence, energy) / sqrt(regr_sxx(valence, energy) * regr_syy(valence, energy)) END AS DOUBLE) AS r, CAST(regr_count(valence, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(valence, loudness) > 0 AND regr_syy(valence, loudness) > 0 THEN regr_sxy(valence, loudness) / sqrt(regr_sxx(valence, loudness) * regr_syy(valence, loudness)) END AS DOUBLE) AS r, CAST(regr_count(valence, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(valence, speechiness) > 0 AND regr_syy(valence, speechiness) > 0 THEN regr_sxy(valence, speechiness) / sqrt(regr_sxx(valence, speechiness) * regr_syy(valence, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(valence, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(valence, acousticness) > 0 AND regr_syy(valence, acousticness) > 0 THEN regr_sxy(valence, acousticness) / sqrt(regr_sxx(valence, acousticness) * regr_syy(valence, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(valence, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(valence, instrumentalness) > 0 AND regr_syy(valence, instrumentalness) > 0 THEN regr_sxy(valence, instrumentalness) / sqrt(regr_sxx(valence, instrumentalness) * regr_syy(valence, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(valence, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(valence, liveness) > 0 AND regr_syy(valence, liveness) > 0 THEN regr_sxy(valence, liveness) / sqrt(regr_sxx(valence, liveness) * regr_syy(valence, liveness)) END AS DOUBLE) AS r, CAST(regr_count(valence, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(valence, valence) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(valence, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(valence, tempo) > 0 AND regr_syy(valence, tempo) > 0 THEN regr_sxy(valence, tempo) / sqrt(regr_sxx(valence, tempo) * regr_syy(valence, tempo)) END AS DOUBLE) AS r, CAST(regr_count(valence, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(valence, time_signature) > 0 AND regr_syy(valence, time_signature) > 0 THEN regr_sxy(valence, time_signature) / sqrt(regr_sxx(valence, time_signature) * regr_syy(valence, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(valence, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'valence' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(valence, duration_ms) > 0 AND regr_syy(valence, duration_ms) > 0 THEN regr_sxy(valence, duration_ms) / sqrt(regr_sxx(valence, duration_ms) * regr_syy(valence, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(valence, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(tempo, follower_count) > 0 AND regr_syy(tempo, follower_count) > 0 THEN regr_sxy(tempo, follower_count) / sqrt(regr_sxx(tempo, follower_count) * regr_syy(tempo, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(tempo, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(tempo, danceability) > 0 AND regr_syy(tempo, danceability) > 0 THEN regr_sxy(tempo, danceability) / sqrt(regr_sxx(tempo, danceability) * regr_syy(tempo, danceability)) END AS DOUBLE) AS r, CAST(regr_count(tempo, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(tempo, energy) > 0 AND regr_syy(tempo, energy) > 0 THEN regr_sxy(tempo, energy) / sqrt(regr_sxx(tempo, energy) * regr_syy(tempo, energy)) END AS DOUBLE) AS r, CAST(regr_count(tempo, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(tempo, loudness) > 0 AND regr_syy(tempo, loudness) > 0 THEN regr_sxy(tempo, loudness) / sqrt(regr_sxx(tempo, loudness) * regr_syy(tempo, loudness)) END AS DOUBLE) AS r, CAST(regr_count(tempo, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(tempo, speechiness) > 0 AND regr_syy(tempo, speechiness) > 0 THEN regr_sxy(tempo, speechiness) / sqrt(regr_sxx(tempo, speechiness) * regr_syy(tempo, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(tempo, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(tempo, acousticness) > 0 AND regr_syy(tempo, acousticness) > 0 THEN regr_sxy(tempo, acousticness) / sqrt(regr_sxx(tempo, acousticness) * regr_syy(tempo, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(tempo, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(tempo, instrumentalness) > 0 AND regr_syy(tempo, instrumentalness) > 0 THEN regr_sxy(tempo, instrumentalness) / sqrt(regr_sxx(tempo, instrumentalness) * regr_syy(tempo, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(tempo, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(tempo, liveness) > 0 AND regr_syy(tempo, liveness) > 0 THEN regr_sxy(tempo, liveness) / sqrt(regr_sxx(tempo, liveness) * regr_syy(tempo, liveness)) END AS DOUBLE) AS r, CAST(regr_count(tempo, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(tempo, valence) > 0 AND regr_syy(tempo, valence) > 0 THEN regr_sxy(tempo, valence) / sqrt(regr_sxx(tempo, valence) * regr_syy(tempo, valence)) END AS DOUBLE) AS r, CAST(regr_count(tempo, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(tempo, tempo) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(tempo, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(tempo, time_signature) > 0 AND regr_syy(tempo, time_signature) > 0 THEN regr_sxy(tempo, time_signature) / sqrt(regr_sxx(tempo, time_signature) * regr_syy(tempo, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(tempo, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'tempo' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(tempo, duration_ms) > 0 AND regr_syy(tempo, duration_ms) > 0 THEN regr_sxy(tempo, duration_ms) / sqrt(regr_sxx(tempo, duration_ms) * regr_syy(tempo, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(tempo, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, follower_count) > 0 AND regr_syy(time_signature, follower_count) > 0 THEN regr_sxy(time_signature, follower_count) / sqrt(regr_sxx(time_signature, follower_count) * regr_syy(time_signature, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, danceability) > 0 AND regr_syy(time_signature, danceability) > 0 THEN regr_sxy(time_signature, danceability) / sqrt(regr_sxx(time_signature, danceability) * regr_syy(time_signature, danceability)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, energy) > 0 AND regr_syy(time_signature, energy) > 0 THEN regr_sxy(time_signature, energy) / sqrt(regr_sxx(time_signature, energy) * regr_syy(time_signature, energy)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, loudness) > 0 AND regr_syy(time_signature, loudness) > 0 THEN regr_sxy(time_signature, loudness) / sqrt(regr_sxx(time_signature, loudness) * regr_syy(time_signature, loudness)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, speechiness) > 0 AND regr_syy(time_signature, speechiness) > 0 THEN regr_sxy(time_signature, speechiness) / sqrt(regr_sxx(time_signature, speechiness) * regr_syy(time_signature, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, acousticness) > 0 AND regr_syy(time_signature, acousticness) > 0 THEN regr_sxy(time_signature, acousticness) / sqrt(regr_sxx(time_signature, acousticness) * regr_syy(time_signature, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, instrumentalness) > 0 AND regr_syy(time_signature, instrumentalness) > 0 THEN regr_sxy(time_signature, instrumentalness) / sqrt(regr_sxx(time_signature, instrumentalness) * regr_syy(time_signature, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, liveness) > 0 AND regr_syy(time_signature, liveness) > 0 THEN regr_sxy(time_signature, liveness) / sqrt(regr_sxx(time_signature, liveness) * regr_syy(time_signature, liveness)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, valence) > 0 AND regr_syy(time_signature, valence) > 0 THEN regr_sxy(time_signature, valence) / sqrt(regr_sxx(time_signature, valence) * regr_syy(time_signature, valence)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, tempo) > 0 AND regr_syy(time_signature, tempo) > 0 THEN regr_sxy(time_signature, tempo) / sqrt(regr_sxx(time_signature, tempo) * regr_syy(time_signature, tempo)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, time_signature) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(time_signature, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'time_signature' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(time_signature, duration_ms) > 0 AND regr_syy(time_signature, duration_ms) > 0 THEN regr_sxy(time_signature, duration_ms) / sqrt(regr_sxx(time_signature, duration_ms) * regr_syy(time_signature, duration_ms)) END AS DOUBLE) AS r, CAST(regr_count(time_signature, duration_ms) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'follower_count' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, follower_count) > 0 AND regr_syy(duration_ms, follower_count) > 0 THEN regr_sxy(duration_ms, follower_count) / sqrt(regr_sxx(duration_ms, follower_count) * regr_syy(duration_ms, follower_count)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, follower_count) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'danceability' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, danceability) > 0 AND regr_syy(duration_ms, danceability) > 0 THEN regr_sxy(duration_ms, danceability) / sqrt(regr_sxx(duration_ms, danceability) * regr_syy(duration_ms, danceability)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, danceability) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'energy' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, energy) > 0 AND regr_syy(duration_ms, energy) > 0 THEN regr_sxy(duration_ms, energy) / sqrt(regr_sxx(duration_ms, energy) * regr_syy(duration_ms, energy)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, energy) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'loudness' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, loudness) > 0 AND regr_syy(duration_ms, loudness) > 0 THEN regr_sxy(duration_ms, loudness) / sqrt(regr_sxx(duration_ms, loudness) * regr_syy(duration_ms, loudness)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, loudness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'speechiness' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, speechiness) > 0 AND regr_syy(duration_ms, speechiness) > 0 THEN regr_sxy(duration_ms, speechiness) / sqrt(regr_sxx(duration_ms, speechiness) * regr_syy(duration_ms, speechiness)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, speechiness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'acousticness' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, acousticness) > 0 AND regr_syy(duration_ms, acousticness) > 0 THEN regr_sxy(duration_ms, acousticness) / sqrt(regr_sxx(duration_ms, acousticness) * regr_syy(duration_ms, acousticness)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, acousticness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'instrumentalness' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, instrumentalness) > 0 AND regr_syy(duration_ms, instrumentalness) > 0 THEN regr_sxy(duration_ms, instrumentalness) / sqrt(regr_sxx(duration_ms, instrumentalness) * regr_syy(duration_ms, instrumentalness)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, instrumentalness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'liveness' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, liveness) > 0 AND regr_syy(duration_ms, liveness) > 0 THEN regr_sxy(duration_ms, liveness) / sqrt(regr_sxx(duration_ms, liveness) * regr_syy(duration_ms, liveness)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, liveness) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'valence' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, valence) > 0 AND regr_syy(duration_ms, valence) > 0 THEN regr_sxy(duration_ms, valence) / sqrt(regr_sxx(duration_ms, valence) * regr_syy(duration_ms, valence)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, valence) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'tempo' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, tempo) > 0 AND regr_syy(duration_ms, tempo) > 0 THEN regr_sxy(duration_ms, tempo) / sqrt(regr_sxx(duration_ms, tempo) * regr_syy(duration_ms, tempo)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, tempo) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'time_signature' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, time_signature) > 0 AND regr_syy(duration_ms, time_signature) > 0 THEN regr_sxy(duration_ms, time_signature) / sqrt(regr_sxx(duration_ms, time_signature) * regr_syy(duration_ms, time_signature)) END AS DOUBLE) AS r, CAST(regr_count(duration_ms, time_signature) AS BIGINT) AS n FROM j
UNION ALL
SELECT 'duration_ms' AS col_a, 'duration_ms' AS col_b, CAST(CASE WHEN regr_sxx(duration_ms, duration_ms) > 0 THEN 1.0 END AS DOUBLE) AS r, CAST(regr_count(duration_ms, duration_ms) AS BIGINT) AS n FROM j
