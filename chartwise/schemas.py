"""Schemas of the six source tables and of the two raw response payloads."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ALBUMS = _struct(
    ("album_id", S), ("artist_id", S), ("name", S), ("year", I), ("track_count", I)
)

# Audio features in the order the collection job stores them.
AUDIO_FEATURES = (
    "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "time_signature",
)
INT_FEATURES = ("key", "mode", "time_signature")

TRACKS = _struct(
    ("track_id", S), ("album_id", S), ("artist_id", S), ("artist_name", S),
    ("label", S), ("track_name", S), ("duration_ms", L), ("explicit", B),
    ("preview_url", S), ("isrc", S),
    *[(f, I if f in INT_FEATURES else D) for f in AUDIO_FEATURES],
)
TRACK_KEY = ("track_id", "album_id", "artist_id")

ARTIST_SOCIALS = _struct(
    ("artist_id", S), ("follower_count", L), ("twitter", S), ("instagram", S)
)

TWITTER = _struct(
    ("id", S), ("name", S), ("username", S), ("bio", S), ("location", S),
    ("url", S), ("join_date", S), ("join_time", S), ("tweets", L),
    ("following", L), ("followers", L), ("likes", L), ("media", S),
    ("private", S), ("verified", I), ("profile_image_url", S),
    ("background_image", S),
)
TWITTER_TEXT = (
    "id", "name", "username", "bio", "location", "url", "join_date",
    "join_time", "private", "profile_image_url", "background_image",
)
ACCOUNT_METRICS = ("tweets", "following", "followers", "likes")

ALBUM_PAYLOADS = _struct(("batch_id", L), ("fetched_at", T.TimestampType()), ("payload", S))
FEATURE_PAYLOADS = _struct(
    ("batch_id", L), ("chunk_no", I), ("fetched_at", T.TimestampType()), ("payload", S)
)

TABLES: dict[str, T.StructType] = {
    "albums": ALBUMS,
    "tracks": TRACKS,
    "artist_socials": ARTIST_SOCIALS,
    "twitter": TWITTER,
    "album_payloads": ALBUM_PAYLOADS,
    "feature_payloads": FEATURE_PAYLOADS,
}

# Mean audio columns per artist used by the audio analyses (key and mode are
# categorical and left out).
ARTIST_AUDIO_MEANS = (
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "time_signature",
    "duration_ms",
)

# Numeric columns of the track table, in table order.
TRACK_NUMERIC = tuple(
    f.name for f in TRACKS.fields if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType))
)
