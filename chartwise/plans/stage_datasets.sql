-- Rows, columns and null cells of each copy; empty strings read back as null.
SELECT 'albums' AS table_name, count(*) AS rows, 5 AS columns,
       CAST(sum((album_id IS NULL OR album_id = '')::INT + (artist_id IS NULL OR artist_id = '')::INT
           + (name IS NULL OR name = '')::INT + (year IS NULL)::INT + (track_count IS NULL)::INT) AS BIGINT) AS null_cells
FROM albums
UNION ALL
SELECT 'artist_socials', count(*), 4,
       CAST(sum((artist_id IS NULL OR artist_id = '')::INT + (follower_count IS NULL)::INT
           + (twitter IS NULL OR twitter = '')::INT + (instagram IS NULL OR instagram = '')::INT) AS BIGINT)
FROM artist_socials
UNION ALL
SELECT 'twitter', count(*), 17,
       CAST(sum((id IS NULL OR id = '')::INT + (name IS NULL OR name = '')::INT + (username IS NULL OR username = '')::INT
           + (bio IS NULL OR bio = '')::INT + (location IS NULL OR location = '')::INT + (url IS NULL OR url = '')::INT
           + (join_date IS NULL OR join_date = '')::INT + (join_time IS NULL OR join_time = '')::INT
           + (tweets IS NULL)::INT + (following IS NULL)::INT + (followers IS NULL)::INT + (likes IS NULL)::INT
           + (media IS NULL OR media = '')::INT + (private IS NULL OR private = '')::INT + (verified IS NULL)::INT
           + (profile_image_url IS NULL OR profile_image_url = '')::INT
           + (background_image IS NULL OR background_image = '')::INT) AS BIGINT)
FROM twitter
