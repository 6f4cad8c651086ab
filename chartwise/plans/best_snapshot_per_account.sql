-- Per account id (nulls one group) the snapshot with the most followers, null first;
-- ties go to the largest username, then following, likes, tweets and verified.
SELECT id, username, followers, following, likes, tweets, verified FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY followers DESC NULLS FIRST, username DESC NULLS LAST, following DESC NULLS LAST, likes DESC NULLS LAST, tweets DESC NULLS LAST, verified DESC NULLS LAST) AS rn FROM twitter)
WHERE rn = 1
