-- Account snapshots with text nulls as '', media parsed (0 otherwise) and metric nulls as 0.
SELECT coalesce(id, '') AS id, coalesce(name, '') AS name, coalesce(username, '') AS username,
       coalesce(bio, '') AS bio, coalesce(location, '') AS location, coalesce(url, '') AS url,
       coalesce(join_date, '') AS join_date, coalesce(join_time, '') AS join_time,
       coalesce(tweets, 0) AS tweets, coalesce(following, 0) AS following, coalesce(followers, 0) AS followers,
       coalesce(likes, 0) AS likes,
       CAST(coalesce(CASE WHEN regexp_full_match(media, '[0-9]+') THEN TRY_CAST(media AS BIGINT) END, 0) AS BIGINT) AS media,
       coalesce(private, '') AS private, CAST(coalesce(verified, 0) AS INTEGER) AS verified,
       coalesce(profile_image_url, '') AS profile_image_url, coalesce(background_image, '') AS background_image
FROM twitter
