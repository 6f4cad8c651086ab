-- One row per username with name count and metric maxima.
SELECT username, count(name) AS observation_ct, max(tweets) AS tweets, max(following) AS following,
       max(followers) AS followers, max(likes) AS likes,
       max(CASE WHEN regexp_full_match(media, '[0-9]+') THEN TRY_CAST(media AS BIGINT) END) AS media,
       max(verified) AS verified
FROM twitter GROUP BY username
