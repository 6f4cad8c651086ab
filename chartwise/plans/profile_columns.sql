-- Column profile of the account snapshots.
SELECT 'id' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE id IS NULL) AS missing, (SELECT count(DISTINCT id) FROM twitter) AS distinct_values, (SELECT CAST(id AS VARCHAR) FROM twitter WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, CAST(id AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'name' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE name IS NULL) AS missing, (SELECT count(DISTINCT name) FROM twitter) AS distinct_values, (SELECT CAST(name AS VARCHAR) FROM twitter WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, CAST(name AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'username' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE username IS NULL) AS missing, (SELECT count(DISTINCT username) FROM twitter) AS distinct_values, (SELECT CAST(username AS VARCHAR) FROM twitter WHERE username IS NOT NULL GROUP BY username ORDER BY count(*) DESC, CAST(username AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE username IS NOT NULL GROUP BY username ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'bio' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE bio IS NULL) AS missing, (SELECT count(DISTINCT bio) FROM twitter) AS distinct_values, (SELECT CAST(bio AS VARCHAR) FROM twitter WHERE bio IS NOT NULL GROUP BY bio ORDER BY count(*) DESC, CAST(bio AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE bio IS NOT NULL GROUP BY bio ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'location' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE location IS NULL) AS missing, (SELECT count(DISTINCT location) FROM twitter) AS distinct_values, (SELECT CAST(location AS VARCHAR) FROM twitter WHERE location IS NOT NULL GROUP BY location ORDER BY count(*) DESC, CAST(location AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE location IS NOT NULL GROUP BY location ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'url' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE url IS NULL) AS missing, (SELECT count(DISTINCT url) FROM twitter) AS distinct_values, (SELECT CAST(url AS VARCHAR) FROM twitter WHERE url IS NOT NULL GROUP BY url ORDER BY count(*) DESC, CAST(url AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE url IS NOT NULL GROUP BY url ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'join_date' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE join_date IS NULL) AS missing, (SELECT count(DISTINCT join_date) FROM twitter) AS distinct_values, (SELECT CAST(join_date AS VARCHAR) FROM twitter WHERE join_date IS NOT NULL GROUP BY join_date ORDER BY count(*) DESC, CAST(join_date AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE join_date IS NOT NULL GROUP BY join_date ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'join_time' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE join_time IS NULL) AS missing, (SELECT count(DISTINCT join_time) FROM twitter) AS distinct_values, (SELECT CAST(join_time AS VARCHAR) FROM twitter WHERE join_time IS NOT NULL GROUP BY join_time ORDER BY count(*) DESC, CAST(join_time AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE join_time IS NOT NULL GROUP BY join_time ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'tweets' AS column_name, 'BIGINT' AS data_type, (SELECT count(*) FROM twitter WHERE tweets IS NULL) AS missing, (SELECT count(DISTINCT tweets) FROM twitter) AS distinct_values, (SELECT CAST(tweets AS VARCHAR) FROM twitter WHERE tweets IS NOT NULL GROUP BY tweets ORDER BY count(*) DESC, CAST(tweets AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE tweets IS NOT NULL GROUP BY tweets ORDER BY count(*) DESC LIMIT 1) AS commonest_count, count(*) FILTER (WHERE CAST(tweets AS DOUBLE) = 0) AS zeros, avg(CAST(tweets AS DOUBLE)) AS mean, stddev_samp(CAST(tweets AS DOUBLE)) AS std, min(CAST(tweets AS DOUBLE)) AS min, quantile_cont(CAST(tweets AS DOUBLE), 0.5) AS p50, max(CAST(tweets AS DOUBLE)) AS max, CASE WHEN count(CAST(tweets AS DOUBLE)) >= 3 THEN skewness(CAST(tweets AS DOUBLE)) END AS skewness, CASE WHEN count(CAST(tweets AS DOUBLE)) >= 4 THEN kurtosis(CAST(tweets AS DOUBLE)) END AS kurtosis FROM twitter
UNION ALL
SELECT 'following' AS column_name, 'BIGINT' AS data_type, (SELECT count(*) FROM twitter WHERE following IS NULL) AS missing, (SELECT count(DISTINCT following) FROM twitter) AS distinct_values, (SELECT CAST(following AS VARCHAR) FROM twitter WHERE following IS NOT NULL GROUP BY following ORDER BY count(*) DESC, CAST(following AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE following IS NOT NULL GROUP BY following ORDER BY count(*) DESC LIMIT 1) AS commonest_count, count(*) FILTER (WHERE CAST(following AS DOUBLE) = 0) AS zeros, avg(CAST(following AS DOUBLE)) AS mean, stddev_samp(CAST(following AS DOUBLE)) AS std, min(CAST(following AS DOUBLE)) AS min, quantile_cont(CAST(following AS DOUBLE), 0.5) AS p50, max(CAST(following AS DOUBLE)) AS max, CASE WHEN count(CAST(following AS DOUBLE)) >= 3 THEN skewness(CAST(following AS DOUBLE)) END AS skewness, CASE WHEN count(CAST(following AS DOUBLE)) >= 4 THEN kurtosis(CAST(following AS DOUBLE)) END AS kurtosis FROM twitter
UNION ALL
SELECT 'followers' AS column_name, 'BIGINT' AS data_type, (SELECT count(*) FROM twitter WHERE followers IS NULL) AS missing, (SELECT count(DISTINCT followers) FROM twitter) AS distinct_values, (SELECT CAST(followers AS VARCHAR) FROM twitter WHERE followers IS NOT NULL GROUP BY followers ORDER BY count(*) DESC, CAST(followers AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE followers IS NOT NULL GROUP BY followers ORDER BY count(*) DESC LIMIT 1) AS commonest_count, count(*) FILTER (WHERE CAST(followers AS DOUBLE) = 0) AS zeros, avg(CAST(followers AS DOUBLE)) AS mean, stddev_samp(CAST(followers AS DOUBLE)) AS std, min(CAST(followers AS DOUBLE)) AS min, quantile_cont(CAST(followers AS DOUBLE), 0.5) AS p50, max(CAST(followers AS DOUBLE)) AS max, CASE WHEN count(CAST(followers AS DOUBLE)) >= 3 THEN skewness(CAST(followers AS DOUBLE)) END AS skewness, CASE WHEN count(CAST(followers AS DOUBLE)) >= 4 THEN kurtosis(CAST(followers AS DOUBLE)) END AS kurtosis FROM twitter
UNION ALL
SELECT 'likes' AS column_name, 'BIGINT' AS data_type, (SELECT count(*) FROM twitter WHERE likes IS NULL) AS missing, (SELECT count(DISTINCT likes) FROM twitter) AS distinct_values, (SELECT CAST(likes AS VARCHAR) FROM twitter WHERE likes IS NOT NULL GROUP BY likes ORDER BY count(*) DESC, CAST(likes AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE likes IS NOT NULL GROUP BY likes ORDER BY count(*) DESC LIMIT 1) AS commonest_count, count(*) FILTER (WHERE CAST(likes AS DOUBLE) = 0) AS zeros, avg(CAST(likes AS DOUBLE)) AS mean, stddev_samp(CAST(likes AS DOUBLE)) AS std, min(CAST(likes AS DOUBLE)) AS min, quantile_cont(CAST(likes AS DOUBLE), 0.5) AS p50, max(CAST(likes AS DOUBLE)) AS max, CASE WHEN count(CAST(likes AS DOUBLE)) >= 3 THEN skewness(CAST(likes AS DOUBLE)) END AS skewness, CASE WHEN count(CAST(likes AS DOUBLE)) >= 4 THEN kurtosis(CAST(likes AS DOUBLE)) END AS kurtosis FROM twitter
UNION ALL
SELECT 'media' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE media IS NULL) AS missing, (SELECT count(DISTINCT media) FROM twitter) AS distinct_values, (SELECT CAST(media AS VARCHAR) FROM twitter WHERE media IS NOT NULL GROUP BY media ORDER BY count(*) DESC, CAST(media AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE media IS NOT NULL GROUP BY media ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'private' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE private IS NULL) AS missing, (SELECT count(DISTINCT private) FROM twitter) AS distinct_values, (SELECT CAST(private AS VARCHAR) FROM twitter WHERE private IS NOT NULL GROUP BY private ORDER BY count(*) DESC, CAST(private AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE private IS NOT NULL GROUP BY private ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'verified' AS column_name, 'INT' AS data_type, (SELECT count(*) FROM twitter WHERE verified IS NULL) AS missing, (SELECT count(DISTINCT verified) FROM twitter) AS distinct_values, (SELECT CAST(verified AS VARCHAR) FROM twitter WHERE verified IS NOT NULL GROUP BY verified ORDER BY count(*) DESC, CAST(verified AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE verified IS NOT NULL GROUP BY verified ORDER BY count(*) DESC LIMIT 1) AS commonest_count, count(*) FILTER (WHERE CAST(verified AS DOUBLE) = 0) AS zeros, avg(CAST(verified AS DOUBLE)) AS mean, stddev_samp(CAST(verified AS DOUBLE)) AS std, min(CAST(verified AS DOUBLE)) AS min, quantile_cont(CAST(verified AS DOUBLE), 0.5) AS p50, max(CAST(verified AS DOUBLE)) AS max, CASE WHEN count(CAST(verified AS DOUBLE)) >= 3 THEN skewness(CAST(verified AS DOUBLE)) END AS skewness, CASE WHEN count(CAST(verified AS DOUBLE)) >= 4 THEN kurtosis(CAST(verified AS DOUBLE)) END AS kurtosis FROM twitter
UNION ALL
SELECT 'profile_image_url' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE profile_image_url IS NULL) AS missing, (SELECT count(DISTINCT profile_image_url) FROM twitter) AS distinct_values, (SELECT CAST(profile_image_url AS VARCHAR) FROM twitter WHERE profile_image_url IS NOT NULL GROUP BY profile_image_url ORDER BY count(*) DESC, CAST(profile_image_url AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE profile_image_url IS NOT NULL GROUP BY profile_image_url ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
UNION ALL
SELECT 'background_image' AS column_name, 'STRING' AS data_type, (SELECT count(*) FROM twitter WHERE background_image IS NULL) AS missing, (SELECT count(DISTINCT background_image) FROM twitter) AS distinct_values, (SELECT CAST(background_image AS VARCHAR) FROM twitter WHERE background_image IS NOT NULL GROUP BY background_image ORDER BY count(*) DESC, CAST(background_image AS VARCHAR) LIMIT 1) AS commonest, (SELECT count(*) FROM twitter WHERE background_image IS NOT NULL GROUP BY background_image ORDER BY count(*) DESC LIMIT 1) AS commonest_count, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis
