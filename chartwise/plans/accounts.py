"""Social handles and account snapshots.

Artist snapshots carry a profile URL; account snapshots carry a username.
These jobs derive handles, reduce repeated snapshots to one row per artist or
account, and measure how handles link the two tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.handles import handle_from_url
from chartwise.operators.dedup import best_row_per_key
from chartwise.sources.tables import Tables


def parse_count(text: Column | str) -> Column:
    """A count held as text: decimal digits give their value, anything else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def extract_handles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every artist snapshot with the handle taken from its profile URL."""
    s = Tables(spark, base_dir).artist_socials
    return s.select("artist_id", "twitter", handle_from_url("twitter").alias("username"))


def best_snapshot_per_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist the snapshot with the largest follower count, null ranking first."""
    s = Tables(spark, base_dir).artist_socials
    return best_row_per_key(s, ["artist_id"], "follower_count", nulls_first=True)


def best_accounts(twitter: DataFrame) -> DataFrame:
    """Per account id (nulls one group) the snapshot with the most followers, null first.

    Only the returned columns are read: ties on followers are broken by the
    largest username, then following, likes, tweets and verified, so the
    scan skips the free-text columns (bio, location, links) entirely.
    """
    cols = ["id", "username", "followers", "following", "likes", "tweets", "verified"]
    return best_row_per_key(twitter.select(*cols), ["id"], "followers", nulls_first=True)


def best_snapshot_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_accounts(Tables(spark, base_dir).twitter)


def collapse_snapshots(twitter: DataFrame) -> DataFrame:
    """One row per username: count of non-null names and each metric's maximum."""
    return twitter.groupBy("username").agg(
        F.count("name").alias("observation_ct"),
        F.max("tweets").alias("tweets"), F.max("following").alias("following"),
        F.max("followers").alias("followers"), F.max("likes").alias("likes"),
        F.max(parse_count("media")).alias("media"), F.max("verified").alias("verified"))


def collapse_account_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return collapse_snapshots(Tables(spark, base_dir).twitter)


def handle_link_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per non-null handle: artists and snapshots using it, accounts and account rows."""
    t = Tables(spark, base_dir)
    artists = (t.artist_socials.select("artist_id", handle_from_url("twitter").alias("handle"))
               .where(F.col("handle").isNotNull())
               .groupBy("handle").agg(F.count_distinct("artist_id").alias("artists"),
                                      F.count("*").alias("snapshots")))
    accounts = (t.twitter.where(F.col("username").isNotNull()).groupBy("username")
                .agg(F.count_distinct("id").alias("accounts"), F.count("*").alias("account_rows")))
    return (artists.join(accounts, artists["handle"] == accounts["username"], "left")
            .select("handle", "artists", "snapshots",
                    F.coalesce("accounts", F.lit(0)).alias("accounts"),
                    F.coalesce("account_rows", F.lit(0)).alias("account_rows")))


LINK_COLUMNS = ("artist_id", "username", "follower_count", "account_id", "followers", "following",
                "likes", "tweets", "verified")


def link_accounts(artists: DataFrame, twitter: DataFrame) -> DataFrame:
    """Artists with a handle joined to their account's best complete snapshot.

    Accounts: per non-null id the snapshot with the most followers (null
    first), kept only when username and all five metrics are present. The
    join on username is case-sensitive and pairs multiply.
    """
    metrics = ["followers", "following", "likes", "tweets", "verified"]
    accounts = (best_row_per_key(twitter.where(F.col("id").isNotNull()).select("id", "username", *metrics),
                                 ["id"], "followers")
                .na.drop(subset=["username", *metrics]))
    linked = artists.where(F.col("username").isNotNull()).select("artist_id", "username", "follower_count")
    return (linked.join(accounts, "username")
            .select("artist_id", "username", "follower_count", F.col("id").alias("account_id"), *metrics))


def link_social_accounts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save one row per artist with its handle, then link artists to accounts.

    Writes under ``out_dir`` (default: a new folder under the session's
    checkpoint folder): ``artists`` (one snapshot per artist with its derived
    username), ``linked`` (the returned rows), ``correlations`` (Pearson
    matrix of the linked metrics) and ``profile`` (column profile of the
    linked rows).
    """
    from chartwise.operators.dedup import any_row_per_key
    from chartwise.operators.profile import profile_columns
    from chartwise.operators.stats import correlation_matrix
    from chartwise.session import work_dir

    out_dir = out_dir or work_dir(spark, "link_social_accounts")
    t = Tables(spark, base_dir)
    artists = any_row_per_key(t.artist_socials, ["artist_id"]).withColumn(
        "username", handle_from_url("twitter"))
    artists.write.mode("overwrite").parquet(f"{out_dir}/artists")
    saved = spark.read.parquet(f"{out_dir}/artists")
    link_accounts(saved, t.twitter).write.mode("overwrite").parquet(f"{out_dir}/linked")
    linked = spark.read.parquet(f"{out_dir}/linked")
    correlation_matrix(linked, ["follower_count", "followers", "following", "likes", "tweets", "verified"]
                       ).write.mode("overwrite").parquet(f"{out_dir}/correlations")
    profile_columns(linked).write.mode("overwrite").parquet(f"{out_dir}/profile")
    return linked
