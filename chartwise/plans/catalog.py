"""Catalogue size against popularity.

``artist_catalog`` gives one row per artist and spelling of its name for
artists with a known social handle: followers, total tracks and photo link.
The three analyses built on it ask how catalogue size relates to popularity:
how many artists fall in each track-count bin (``track_bin_distribution``),
the mean followers of popular artists per bin (``followers_by_track_bin``,
the flagship table), and the most-followed artists with a single track
(``top_artists_by_track_count``), and whether older catalogues carry more
followers (``artist_profile_by_year``, ``followers_by_release_decade``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.functions.bins import TRACK_BIN_EDGES, release_decade, track_bin_index, track_bin_labels
from chartwise.operators.ordering import top_k
from chartwise.operators.quantiles import exact_quantile_value
from chartwise.session import materialize
from chartwise.plans.artists import (commonest_name, max_followers, name_pairs,
                                     socials_with_known_handle, track_totals)
from chartwise.sources.tables import Tables


def catalog_rows(socials: DataFrame, twitter: DataFrame, albums: DataFrame, tracks: DataFrame,
                 max_total_tracks: int = 500, one_name_per_artist: bool = False) -> DataFrame:
    """One row per (artist, name spelling) with followers, total tracks and photo link.

    Snapshots are filtered to known handles *before* grouping; per artist the
    largest follower_count and the largest instagram link are taken
    independently. Artists without a track row are absent; an artist with two
    names in the track table gives two rows, and so weighs twice in the
    thresholds, bins and means built on these rows. With
    ``one_name_per_artist`` each artist keeps only its commonest spelling and
    counts once.
    """
    per_artist = max_followers(socials_with_known_handle(socials, twitter), "instagram")
    totals = track_totals(albums).where(F.col("total_tracks") <= max_total_tracks)
    names = commonest_name(tracks) if one_name_per_artist else name_pairs(tracks)
    return (per_artist.join(totals, "artist_id")
            .join(names, "artist_id")
            .select("artist_id", "artist_name", "follower_count", "total_tracks", "instagram"))


def artist_catalog(spark: SparkSession, base_dir: str, max_total_tracks: int = 500,
                   one_name_per_artist: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    return catalog_rows(t.artist_socials, t.twitter, t.albums, t.tracks, max_total_tracks,
                        one_name_per_artist)


def _bin_frame(spark: SparkSession, descending: bool) -> DataFrame:
    labels = track_bin_labels(TRACK_BIN_EDGES)
    k = len(labels)
    rows = [((k - i + 1) if descending else i, i, label) for i, label in enumerate(labels, start=1)]
    return spark.createDataFrame(rows, "bin_order int, bin_index int, track_bin string")


def mean_followers_by_bin(catalog: DataFrame, q: float = 0.9) -> DataFrame:
    """Rounded mean followers per track bin over rows above the q-quantile.

    Always one row per bin, from the open bin '200+' (bin_order 1) down to
    '1-25'; a bin with no popular row has a null mean. Means are rounded half
    to even to whole numbers.
    """
    # Only these two columns are stored, so names and photo links are never read.
    catalog = materialize(catalog.select("follower_count", "total_tracks"))
    threshold = exact_quantile_value(catalog, "follower_count", q)
    popular = catalog.where(F.col("follower_count") > threshold)
    means = (popular.groupBy(track_bin_index("total_tracks").alias("bin_index"))
             .agg(F.bround(F.avg("follower_count"), 0).alias("avg_followers")))
    bins = _bin_frame(catalog.sparkSession, descending=True)
    return (bins.join(F.broadcast(means), "bin_index", "left")
            .select("bin_order", "track_bin", F.col("avg_followers").cast("double"))
            .orderBy("bin_order"))


def followers_by_track_bin(spark: SparkSession, base_dir: str, q: float = 0.9,
                           one_name_per_artist: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = catalog_rows(t.artist_socials, t.twitter, t.albums, t.tracks,
                        one_name_per_artist=one_name_per_artist)
    return mean_followers_by_bin(rows, q)


def bin_distribution(catalog: DataFrame, q: float = 0.9) -> DataFrame:
    """Catalogue rows per (track bin, popular); only combinations with rows."""
    # Only these two columns are stored, so names and photo links are never read.
    catalog = materialize(catalog.select("follower_count", "total_tracks"))
    threshold = exact_quantile_value(catalog, "follower_count", q)
    popular = F.when(F.col("follower_count").isNotNull(), F.col("follower_count") > threshold)
    counts = (catalog.groupBy(track_bin_index("total_tracks").alias("bin_index"),
                              popular.alias("popular"))
              .agg(F.count("*").alias("artists")))
    bins = _bin_frame(catalog.sparkSession, descending=False)
    return (counts.join(F.broadcast(bins), "bin_index")
            .select("bin_order", "track_bin", "popular", "artists"))


def track_bin_distribution(spark: SparkSession, base_dir: str, q: float = 0.9,
                           one_name_per_artist: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = catalog_rows(t.artist_socials, t.twitter, t.albums, t.tracks,
                        one_name_per_artist=one_name_per_artist)
    return bin_distribution(rows, q)


def top_by_followers_with_tracks(catalog: DataFrame, tracks: int = 1, top: int = 5) -> DataFrame:
    """The ``top`` most-followed catalogue rows with exactly ``tracks`` tracks."""
    picked = catalog.where((F.col("total_tracks") == tracks) & F.col("follower_count").isNotNull())
    order = [F.desc("follower_count"), F.asc("artist_id"), F.asc_nulls_first("artist_name")]
    return top_k(picked, order, top).select("rank", "artist_name", "follower_count", "instagram")


def top_artists_by_track_count(spark: SparkSession, base_dir: str, tracks: int = 1,
                               top: int = 5, one_name_per_artist: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = catalog_rows(t.artist_socials, t.twitter, t.albums, t.tracks,
                        one_name_per_artist=one_name_per_artist)
    return top_by_followers_with_tracks(rows, tracks, top)


def catalog_by_decade(albums: DataFrame, socials: DataFrame) -> DataFrame:
    """One row per (artist, release decade): album rows, tracks, catalogue share, followers.

    Album rows are reduced to one row per (artist, decade) with a map-side
    partial aggregation before anything else, so an artist owning a third of
    all album rows is a handful of rows from then on; the share window then
    sees at most one row per decade for each artist. Followers are the
    artist's largest follower_count, joined by artist id (null when the
    artist has no snapshot). Repeated album rows count again, as in the
    catalogue totals; null years and placeholder years form the null decade.
    """
    per_decade = (albums.groupBy("artist_id", release_decade("year").alias("decade"))
                  .agg(F.count("*").alias("album_rows"),
                       F.sum("track_count").cast("long").alias("total_tracks")))
    artist_total = F.sum("total_tracks").over(Window.partitionBy("artist_id"))
    shares = per_decade.withColumn(
        "catalogue_share", F.when(artist_total > 0, F.col("total_tracks") / artist_total))
    return (shares.join(max_followers(socials), "artist_id", "left")
            .select("artist_id", "decade", "album_rows", "total_tracks", "catalogue_share",
                    "follower_count"))


def artist_profile_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return catalog_by_decade(t.albums, t.artist_socials)


def followers_by_debut(albums: DataFrame, socials: DataFrame, q: float = 0.9) -> DataFrame:
    """Per debut decade: artists, mean followers, and how many are popular.

    An artist's debut decade is the decade of its earliest album with a known
    release year. The population is the artists with a debut decade and a
    known follower count; popular means strictly above that population's
    exact q-quantile of followers. Each artist counts once, in one decade.
    """
    debut = (albums.where(F.col("artist_id").isNotNull())
             .groupBy("artist_id").agg(F.min(release_decade("year")).alias("debut_decade"))
             .where(F.col("debut_decade").isNotNull()))
    population = materialize(
        debut.join(max_followers(socials).where(F.col("follower_count").isNotNull()), "artist_id"))
    threshold = exact_quantile_value(population, "follower_count", q)
    popular = F.col("follower_count") > threshold
    return (population.groupBy("debut_decade")
            .agg(F.count("*").alias("artists"),
                 F.avg("follower_count").alias("mean_followers"),
                 F.count_if(popular).alias("popular_artists"))
            .withColumn("popular_share", F.col("popular_artists") / F.col("artists"))
            .orderBy("debut_decade"))


def followers_by_release_decade(spark: SparkSession, base_dir: str, q: float = 0.9) -> DataFrame:
    t = Tables(spark, base_dir)
    return followers_by_debut(t.albums, t.artist_socials, q)


def label_reach(tracks: DataFrame, socials: DataFrame) -> DataFrame:
    """Per record label: distinct artists and tracks, and the artists' mean followers.

    Tracks and artists are reduced to one row per label before they are
    counted together, so an artist counts once on each label. The null label
    is one of its own.
    """
    songs = tracks.select("label", "track_id").distinct().groupBy("label").agg(F.count("track_id").alias("tracks"))
    artists = (tracks.select("label", "artist_id").where(F.col("artist_id").isNotNull()).distinct()
               .join(max_followers(socials), "artist_id", "left")
               .groupBy("label").agg(F.count("*").alias("artists"), F.avg("follower_count").alias("mean_followers")))
    both = songs.select("label", F.lit(None).cast("long").alias("artists"), "tracks",
                        F.lit(None).cast("double").alias("mean_followers")).unionByName(
        artists.withColumn("tracks", F.lit(None).cast("long")))
    return both.groupBy("label").agg(
        F.coalesce(F.max("artists"), F.lit(0)).alias("artists"), F.max("tracks").alias("tracks"),
        F.max("mean_followers").alias("mean_followers"))


def followers_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return label_reach(t.tracks, t.artist_socials)
