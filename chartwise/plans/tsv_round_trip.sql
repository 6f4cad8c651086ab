-- The account snapshots with empty strings read back as null.
SELECT id, nullif(name, '') AS name, nullif(username, '') AS username, nullif(bio, '') AS bio,
       nullif(location, '') AS location, nullif(url, '') AS url, nullif(join_date, '') AS join_date,
       nullif(join_time, '') AS join_time, tweets, following, followers, likes, nullif(media, '') AS media,
       nullif(private, '') AS private, verified, nullif(profile_image_url, '') AS profile_image_url,
       nullif(background_image, '') AS background_image
FROM (SELECT * REPLACE (nullif(id, '') AS id) FROM twitter)
