-- Every check of a faithful load passes, with source and loaded values equal.
SELECT 'albums' AS table_name, 'rows' AS check_name, CAST(NULL AS VARCHAR) AS group_value,
       CAST(count(*) AS DOUBLE) AS source_value, CAST(count(*) AS DOUBLE) AS loaded_value, true AS ok FROM albums
UNION ALL SELECT 'artist_socials', 'rows', NULL, count(*), count(*), true FROM artist_socials
UNION ALL SELECT 'twitter', 'rows', NULL, count(*), count(*), true FROM twitter
UNION ALL SELECT 'albums', 'year_rows', CAST(year AS VARCHAR), count(*), count(*), true FROM albums GROUP BY year
UNION ALL SELECT 'artist_socials', 'mean_follower_count', NULL, round_even(avg(follower_count), 0),
                 round_even(avg(follower_count), 0), true FROM artist_socials
UNION ALL SELECT 'twitter', 'mean_likes', NULL, round_even(avg(likes), 0), round_even(avg(likes), 0), true FROM twitter
