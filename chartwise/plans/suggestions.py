"""Social accounts suggested by name for artists whose profile link leads to none.

Artists and accounts that go by the same names are interchangeable to the
matching, so it runs over sets of names: a name that very many artists and
accounts share is compared once, not for each of their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.similar import plain_name, similar_names
from chartwise.plans.artists import with_handle
from chartwise.session import work_dir
from chartwise.sources.tables import Tables


def artists_with_names(socials: DataFrame, tracks: DataFrame, twitter: DataFrame) -> DataFrame:
    """Per artist its ``names`` and whether a profile link leads to an account (``linked``)."""
    users = twitter.select(F.col("username").alias("handle")).where("handle is not null").distinct().withColumn("known", F.lit(True))
    artists = (with_handle(socials, "handle").select("artist_id", "handle").distinct().join(users, "handle", "left")
               .groupBy("artist_id").agg(F.coalesce(F.bool_or("known"), F.lit(False)).alias("linked")))
    names = (tracks.select("artist_id", plain_name("artist_name").alias("name")).where("name is not null").distinct()
             .groupBy("artist_id").agg(F.array_sort(F.collect_list("name")).alias("names")))
    return artists.join(names, "artist_id")


def accounts_with_names(socials: DataFrame, twitter: DataFrame) -> DataFrame:
    """Per account its ``names``, largest ``followers``, and whether no artist links to it (``free``)."""
    handles = with_handle(socials, "username").select("username").where("username is not null").distinct().withColumn(
        "taken", F.lit(True))
    rows = twitter.where("id is not null").select("id", "username", plain_name("name").alias("name"), "followers")
    rows = rows.groupBy("id", "username", "name").agg(F.max("followers").alias("followers"))
    return (rows.join(handles, "username", "left").groupBy("id").agg(
        F.array_sort(F.collect_set("name")).alias("names"), F.max("followers").alias("followers"),
        F.bool_or("taken").isNull().alias("free")).where(F.size("names") > 0))


def suggest(artists: DataFrame, accounts: DataFrame) -> DataFrame:
    """The account whose name is nearest to one of each artist's names.

    ``accounts`` counts those that are equally near; the one with the most
    followers is taken, then the smallest id. Artists without a match are left out.
    """
    best = F.struct(F.col("followers").isNull().alias("unknown"), (-F.col("followers")).alias("fewer"), "id")
    groups = accounts.groupBy(F.col("names").alias("account_names")).agg(F.count("*").alias("n"), F.min(best).alias("best"))
    wanted = artists.select("names").distinct()
    left = wanted.select("names", F.explode("names").alias("left_name"))
    right = groups.select("account_names", F.explode("account_names").alias("right_name"))
    pairs = similar_names(left.select(F.col("left_name").alias("name")), right.select(F.col("right_name").alias("name")))
    near = (pairs.join(left, "left_name").join(right, "right_name")
            .groupBy("names", "account_names").agg(F.min("edits").alias("edits")))
    found = (near.join(groups, "account_names").groupBy("names", "edits").agg(F.sum("n").alias("accounts"), F.min("best").alias("best"))
             .groupBy("names").agg(F.min(F.struct("edits", "accounts", "best")).alias("found")))
    return artists.join(found, "names").select(
        "artist_id", F.col("found.best.id").alias("account_id"), "found.edits", "found.accounts")


def known_link_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the matching by name finds the account of artists whose link is known.

    One row: ``artists`` with a known link and a name, those ``matched`` to
    any account, those matched to the ``right`` one, ``precision`` (right of
    matched) and ``recall`` (right of all). All accounts are candidates.
    """
    t = Tables(spark, base_dir)
    artists = artists_with_names(t.artist_socials, t.tracks, t.twitter).where("linked")
    found = suggest(artists, accounts_with_names(t.artist_socials, t.twitter))
    links = (with_handle(t.artist_socials).select("artist_id", "username").distinct()
             .join(t.twitter.select("username", F.col("id").alias("account_id")).distinct(), "username")
             .select("artist_id", "account_id", F.lit(1).alias("right")).distinct())
    return (artists.select("artist_id").join(found, "artist_id", "left").join(links, ["artist_id", "account_id"], "left")
            .agg(F.count("*").alias("artists"), F.count("account_id").alias("matched"), F.count("right").alias("right"))
            .select("*", F.try_divide("right", "matched").alias("precision"), F.try_divide("right", "artists").alias("recall")))


def suggest_accounts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """An unclaimed account of similar name for every unlinked artist that has one.

    Writes the returned rows to ``<out_dir>/suggestions`` and, to tell how far
    they can be trusted, the accuracy on known links to ``<out_dir>/accuracy``
    (default: a new folder under the session's checkpoint folder).
    """
    out_dir = out_dir or work_dir(spark, "suggest_accounts")
    t = Tables(spark, base_dir)
    artists = artists_with_names(t.artist_socials, t.tracks, t.twitter).where("not linked")
    accounts = accounts_with_names(t.artist_socials, t.twitter).where("free")
    suggest(artists, accounts).write.mode("overwrite").parquet(f"{out_dir}/suggestions")
    known_link_accuracy(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    return spark.read.parquet(f"{out_dir}/suggestions")
