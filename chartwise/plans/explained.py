"""How much of popularity accounts, catalogue and sound explain, together and each by itself."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.ranks import with_position
from chartwise.plans.drivers import ACCOUNT_DRIVERS, DRIVERS, driver_table
from chartwise.schemas import ARTIST_AUDIO_MEANS
from chartwise.session import materialize

#: What is explained, before the drivers that explain it.
COLUMNS = ("follower_count", *DRIVERS)
ITEMS = {"all": DRIVERS, "account": ACCOUNT_DRIVERS, "sound": tuple(ARTIST_AUDIO_MEANS), **{d: (d,) for d in DRIVERS}}


def rank_products(wide: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Sums over all rows of products of two columns' ranks: i, j (places in ``columns``, i <= j), total.

    Ranks are taken from their mean and doubled, so they and the sums are
    whole numbers. ``key`` is unique and no value is null.
    """
    rows = wide.select(key, F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("place", "x"))
    ranked = with_position(materialize(rows), ["place"], "x", "x")
    n = wide.count()
    doubled = F.struct("place", (2 * F.col("x_below") + F.col("x_ties") - n).alias("rank"))
    per_row = ranked.groupBy(key).agg(F.array_sort(F.collect_list(doubled)).alias("ranks"))
    pairs = per_row.select("ranks", F.explode("ranks").alias("one")).select("one", F.explode(F.expr(
        "slice(ranks, one.place + 1, size(ranks))")).alias("other"))
    product = F.col("one.rank").cast("decimal(19,0)") * F.col("other.rank").cast("decimal(18,0)")
    return pairs.groupBy(F.col("one.place").alias("i"), F.col("other.place").alias("j")).agg(F.sum(product).alias("total"))


def explained_share(products: dict[tuple[int, int], int], places: Iterable[int]) -> Fraction:
    """R² of a least-squares fit of column 0 on the columns ``places``, from all sums of products.

    One column after the other is taken out of those that follow. Exact
    fractions tell a column that the earlier ones already contain (nothing of
    it is left) from one that merely resembles them.
    """
    order = [*places, 0]
    left = [[Fraction(products[min(i, j), max(i, j)]) for j in order] for i in order]
    for k in range(len(order) - 1):
        if left[k][k]:
            for i in range(k + 1, len(order)):
                share = left[i][k] / left[k][k]
                if share:
                    left[i] = [x - share * y for x, y in zip(left[i], left[k])]
    return 1 - left[-1][-1] / products[0, 0]


def popularity_explained(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of follower ranks that each driver and kind of driver explains.

    ``alone`` is the share of the item's drivers by themselves, ``extra`` what
    they add to all others. Only artists with every driver known count.
    """
    known = reduce(lambda a, b: a & b, [F.col(d).isNotNull() for d in DRIVERS])
    wide = materialize(driver_table(spark, base_dir).where(known).select("artist_id", *COLUMNS))
    n = wide.count()
    products = {(r.i, r.j): int(r.total) for r in rank_products(wide, "artist_id", COLUMNS).collect()}
    rows = []
    for item, drivers in ITEMS.items():
        alone = extra = None
        if products.get((0, 0)):
            inside = [k for k, c in enumerate(COLUMNS) if c in drivers]
            outside = [k for k in range(1, len(COLUMNS)) if k not in inside]
            alone = float(explained_share(products, inside))
            extra = float(explained_share(products, outside + inside) - explained_share(products, outside))
        rows.append((item, n, alone, extra))
    return spark.createDataFrame(rows, "item string, n long, alone double, extra double")
