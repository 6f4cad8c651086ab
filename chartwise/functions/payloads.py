"""Parsing raw lookup responses.

Each response body is parsed once into Spark's binary VARIANT form (null when
the text is not one valid JSON value), and every field is then read with ``try_variant_get``, which yields null for a missing field or a
value of another type. A bad field therefore spoils only its own value, and a
bad body only its own row, never the rest of its batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.schemas import AUDIO_FEATURES, INT_FEATURES


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let ``spark`` parse objects that repeat a key, which are valid JSON.

    A stream keeps the settings that its session has when it starts, so a
    streaming job calls this first.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed(payload: Column | str = "payload") -> Column:
    """The body as VARIANT; null unless the whole text is one valid JSON value.

    ``try_parse_json`` ignores what follows the first value. So the body is
    parsed as the first element of an array whose second is its own hash: text
    after the body breaks the array or adds an element.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    accept_repeated_keys(SparkSession.active())
    end = F.xxhash64(payload)
    both = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), end.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(both, "$[1]", "bigint") == end) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def top_array(doc: Column, key: str) -> Column:
    """The array under top-level ``key`` as array<variant>; null unless the
    document is an object holding an array there."""
    return F.try_variant_get(doc, f"$.{key}", "array<variant>")


def field(v: Column | str, path: str, type_: str) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, f"$.{path}", type_)


def album_tracks(payloads: DataFrame) -> DataFrame:
    """One row per track item of each non-null album in readable album responses.

    Columns: batch_id, fetched_at, album_id, artist_id, artist_name (first
    artist of the album, null when the list is missing or empty), label,
    track_id, track_name, duration_ms, explicit, preview_url, isrc.
    """
    albums = (payloads
              .select("batch_id", "fetched_at", F.explode(top_array(parsed("payload"), "albums")).alias("al"))
              .where(~F.is_variant_null("al")))
    items = albums.select(
        "batch_id", "fetched_at",
        field("al", "id", "string").alias("album_id"),
        field("al", "artists[0].id", "string").alias("artist_id"),
        field("al", "artists[0].name", "string").alias("artist_name"),
        field("al", "label", "string").alias("label"),
        F.explode(field("al", "tracks.items", "array<variant>")).alias("it"))
    return items.select(
        "batch_id", "fetched_at", "album_id", "artist_id", "artist_name", "label",
        field("it", "id", "string").alias("track_id"),
        field("it", "name", "string").alias("track_name"),
        field("it", "duration_ms", "bigint").alias("duration_ms"),
        field("it", "explicit", "boolean").alias("explicit"),
        field("it", "preview_url", "string").alias("preview_url"),
        field("it", "external_ids.isrc", "string").alias("isrc"))


def album_ids(payloads: DataFrame) -> DataFrame:
    """Distinct ids of the non-null albums in readable album responses."""
    return (payloads.select(F.explode(top_array(parsed("payload"), "albums")).alias("al"))
            .where(~F.is_variant_null("al")).select(field("al", "id", "string").alias("album_id"))
            .where(F.col("album_id").isNotNull()).distinct())


def track_features(payloads: DataFrame) -> DataFrame:
    """One row per non-null element of readable audio-feature responses."""
    elems = (payloads
             .select("batch_id", "chunk_no", "fetched_at",
                     F.explode(top_array(parsed("payload"), "audio_features")).alias("f"))
             .where(~F.is_variant_null("f")))
    return elems.select(
        "batch_id", "chunk_no", "fetched_at", field("f", "id", "string").alias("track_id"),
        *[field("f", c, "int" if c in INT_FEATURES else "double").alias(c) for c in AUDIO_FEATURES])


def is_readable(payload: Column | str, key: str) -> Column:
    """True when the body is valid JSON holding an array under top-level ``key``."""
    return top_array(parsed(payload), key).isNotNull()


def rows_as_json(df: DataFrame) -> DataFrame:
    """One JSON text column ``json`` per row, holding every column of the row."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("json"))


def json_as_rows(df: DataFrame, column: str, schema) -> DataFrame:
    """The inverse of ``rows_as_json``: parse ``column`` with ``schema`` into columns."""
    return df.select(F.from_json(F.col(column), schema).alias("_r")).select("_r.*")
