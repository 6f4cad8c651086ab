"""Pairs of names that a few edits turn into each other, found without comparing all pairs.

Two names match if they differ by at most one edit for every ``PER_EDIT``
characters of the longer one. Names that share a key are compared; no match is
lost:

* Up to ``SHORT`` characters one edit is allowed at most. Such names are equal
  after at most one character is left out of each.
* A longer name of n characters can differ from a partner by n // (PER_EDIT - 1)
  edits at most, so of one piece more than that, at least one stands unchanged
  in the partner, moved by no more places than there are edits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_EDIT = 10
#: Names up to this length allow one edit at most.
SHORT = 2 * PER_EDIT - 1


def plain_name(name: Column | str) -> Column:
    """A name in lower case, letters and digits only; null where nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def _pieces(size: Column) -> Column:
    """How many pieces a name of ``size`` characters is cut into."""
    return F.floor(size / (PER_EDIT - 1)).cast("int") + 1


def _cut(name: Column) -> Column:
    """The pieces of a name, sizes at most one apart, as (at, key)."""
    size, n = F.char_length(name), _pieces(F.char_length(name))

    def piece(k: Column) -> Column:
        at = F.floor(k * size / n).cast("int")
        return F.struct(at.alias("at"), F.substring(name, at + 1, F.floor((k + 1) * size / n).cast("int") - at).alias("key"))

    return F.transform(F.sequence(F.lit(0), n - 1), piece)


def _moved(name: Column) -> Column:
    """The pieces of a name at every place where a partner may hold them, as (at, key)."""
    edits = _pieces(F.char_length(name)) - 1
    return F.flatten(F.transform(_cut(name), lambda p: F.transform(
        F.sequence(F.greatest(p["at"] - edits, F.lit(0)), p["at"] + edits), lambda at: F.struct(at.alias("at"), p["key"].alias("key")))))


def _windows(name: Column) -> Column:
    """Every part of a name that may be a partner's piece, as (at, key)."""
    size = F.char_length(name)
    partners = F.sequence(F.ceil(size * (PER_EDIT - 1) / PER_EDIT).cast("int"), F.floor(size * PER_EDIT / (PER_EDIT - 1)).cast("int"))
    widths = F.array_distinct(F.flatten(F.transform(partners, lambda n: F.array(
        F.floor(n / _pieces(n)).cast("int"), F.ceil(n / _pieces(n)).cast("int")))))
    return F.flatten(F.transform(F.filter(widths, lambda w: w <= size), lambda w: F.transform(
        F.sequence(F.lit(0), size - w), lambda at: F.struct(at.alias("at"), F.substring(name, at + 1, w).alias("key")))))


def _shortened(name: Column) -> Column:
    """A short name, and what leaving out any one character makes of it if it allows an edit."""
    size = F.char_length(name)
    places = F.when(size >= PER_EDIT, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(name), F.transform(
        places, lambda at: F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, size)))))


def names_to_compare(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of names that share a key, left_name and right_name; every match is among them, some more than once."""
    def keys(names: DataFrame, side: str, pieces: Callable[[Column], Column]) -> DataFrame:
        name, size = F.col("name"), F.char_length("name")
        names = names.where(size > 0).distinct()
        short = names.where(size <= SHORT).select(name, F.explode(_shortened(name)).alias("key"), F.lit(-1).alias("at"))
        # A longer name's partner may itself be short.
        long = names.where(size * PER_EDIT >= (SHORT + 1) * (PER_EDIT - 1)).select(name, F.inline(pieces(name)))
        return short.unionByName(long).withColumnRenamed("name", f"{side}_name")

    sizes = F.char_length("left_name"), F.char_length("right_name")
    longer = F.greatest(*sizes)
    return (keys(left, "left", _moved).join(keys(right, "right", _windows), ["key", "at"])
            .where((F.abs(sizes[0] - sizes[1]) * PER_EDIT <= longer) & ((F.col("at") < 0) | (longer > SHORT)))
            .select("left_name", "right_name"))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Matching pairs of the names in two one-column tables ``name``: left_name, right_name, edits.

    Each pair is given once, however often its names are repeated. Null and
    empty names match nothing.
    """
    longer = F.greatest(F.char_length("left_name"), F.char_length("right_name"))
    return (names_to_compare(left, right)
            .select("left_name", "right_name", F.levenshtein("left_name", "right_name").alias("edits"))
            .where(F.col("edits") * PER_EDIT <= longer).distinct())
