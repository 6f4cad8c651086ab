"""Near-duplicate texts by improved consistent weighted sampling.

A text is the weighted set of its runs of five words. A run weighs its count
in the text times the rarity of its words (TF-IDF, with the rarity between 1
and 2, so that a widespread passage counts half of a text's own words). Two
texts draw the same sample with a probability equal to their weighted Jaccard
similarity. Samples are banded; texts that share a band are compared exactly.

Equal texts are reduced to one before anything is compared. In a band's
bucket every text is compared with the bucket's hubs, the texts that meet the
most others over all bands; in small buckets all texts are compared. What this
leaves apart in large buckets is found by rare runs: two texts of a similarity
of 0.8 share one of their rarest runs, so texts of different groups that share
one are compared too, unless what follows that run is too little to reach it.
So no pair that shares a band is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .words import PLAIN_WORDS, TextBlock, frame, mix, text_blocks, windows

SHINGLE = 5
SIMILARITY = 0.8
#: What summing weights in another order may change.
ROUNDING = 1e-5
BANDS, ROWS = 16, 4
#: Texts of a bucket that all others in it are compared with.
HUBS = 3
#: Texts in a bucket up to which all of them are compared with each other.
SMALL_BUCKET = 12
#: Hashed ids that a broadcast table of texts to compare can hold.
ID_SLOTS = 1 << 20
#: Slots that runs are counted in to put the rare ones first.
RUN_SLOTS = 1 << 18
#: What is left of a text from a run on, and the whole, by number of runs and by weight.
BOUNDS = ("runs_left", "runs_all", "weight_left", "weight_all")
#: Words in fewer than one text of this many all count as equally rare.
RARE = 1000

_draw = np.random.default_rng(11)
_R = _draw.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_draw.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _draw.random(1 << 16, dtype=np.float32)
_SEEDS = _draw.integers(1, 1 << 62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_STEP = np.uint64(0x9E3779B97F4A7C15)


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Texts that hold each word (by hash): columns word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for block in text_blocks(batch["text"], PLAIN_WORDS):
                words = block.hashes()
                _, first = np.unique(words ^ mix(block.doc.astype(np.uint64)), return_index=True)
                found.append(words[first])
            words, n = np.unique(np.concatenate(found), return_counts=True)
            yield frame(word=words.astype(np.int64), n=n)

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Rarity:
    """Weight of each word: 1 if every text has it, 2 if fewer than one in RARE has."""

    def __init__(self, docs: DataFrame):
        total = max(docs.count(), 1)
        # A text adds at most its distinct words, so at most RARE times their mean number qualify.
        common = document_frequencies(docs).filter(F.col("n") * RARE > total).toPandas().sort_values("word")
        self.words = common["word"].to_numpy(np.int64)
        self.weights = 1 + np.log(total / common["n"].to_numpy(float)) / np.log(RARE)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), 2.0)
        keys = words.astype(np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, self.weights[at], 2.0)


def weighted_shingles(block: TextBlock, rarity: Rarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word runs of each text with their weights: run, weight, text, in text order.

    A text of one to four words has one run, all of its words.
    """
    words = block.hashes()
    runs, at = windows(words, block.doc, SHINGLE)
    sums = np.concatenate(([0.0], np.cumsum(rarity(words))))
    weights, doc = (sums[at + SHINGLE] - sums[at]) / SHINGLE, block.doc[at]
    sizes = block.per_doc(block.doc)
    first = np.cumsum(sizes) - sizes
    for row in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        own = words[first[row]:first[row] + sizes[row]]
        run = mix(np.bitwise_xor.reduce(mix(own + np.arange(len(own), dtype=np.uint64)), keepdims=True))
        runs, weights, doc = np.append(runs, run), np.append(weights, 1.5), np.append(doc, row)
    _, index, counts = np.unique(runs ^ mix(doc.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    order = np.argsort(doc[index], kind="stable")
    index = index[order]
    return runs[index], weights[index] * counts[order], doc[index]


def band_keys(runs: np.ndarray, weights: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """One key for each band (column) and text with runs (row), from its consistent weighted samples."""
    begins = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
    log_weight = np.log(weights).astype(np.float32)
    keys = np.zeros((len(begins), BANDS), np.uint64)
    # Every sample fills the same arrays, which saves most of the time that new ones take.
    dice, place = np.empty_like(runs), np.empty_like(runs)
    r, beta, log_a, level = (np.empty(len(runs), np.float32) for _ in range(4))

    def draw(table: np.ndarray, bit: int, out: np.ndarray) -> None:
        np.right_shift(dice, np.uint64(bit), out=place)
        np.bitwise_and(place, np.uint64(0xFFFF), out=place)
        table.take(place.view(np.int64), out=out, mode="clip")

    for k, seed in enumerate(_SEEDS):
        np.multiply(runs, seed, out=dice)
        np.right_shift(dice, np.uint64(31), out=place)
        np.bitwise_xor(dice, place, out=dice)
        draw(_R, 48, r)
        draw(_BETA, 32, beta)
        draw(_LOG_C, 16, log_a)
        np.divide(log_weight, r, out=level)
        level += beta
        np.floor(level, out=level)
        level -= beta
        level += 1
        level *= r
        log_a -= level
        # The least value names the sampled run and its level.
        sample = np.minimum.reduceat(log_a, begins).view(np.uint32).astype(np.uint64)
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] * _BAND_STEP + sample + np.uint64(1))
    return keys


def text_signatures(docs: DataFrame, rarity: Rarity) -> DataFrame:
    """Digest and band keys of every text; a text without words has no keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], PLAIN_WORDS):
                runs, weights, doc = weighted_shingles(block, rarity)
                keys: list = [None] * len(block)
                if len(runs):
                    for row, own in zip(np.unique(doc).tolist(), band_keys(runs, weights, doc).astype(np.int64)):
                        keys[row] = own
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][block.first_row:block.first_row + len(block)],
                    pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in block.texts]),
                    pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, digest binary, bands array<long>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """Places of texts (columns text_id, bands) in buckets of n > 1 texts: band, key, text_id, n."""
    places = texts.select("text_id", F.posexplode("bands").alias("band", "key"))
    sizes = places.groupBy("band", "key").agg(F.count("*").alias("n")).filter("n > 1")
    return materialize(places.join(sizes, ["band", "key"]))


def candidate_pairs(places: DataFrame) -> DataFrame:
    """Pairs of texts to compare: all in small buckets, those with a hub in large ones.

    ``first`` marks the pairs with a bucket's main hub, which join most texts that belong together.
    """
    met = places.groupBy("text_id").agg(F.sum("n").alias("met"))
    ranked = places.join(met, "text_id").withColumn("place", F.struct("met", "text_id"))
    with_hub = None
    for number in range(HUBS):
        hubs = ranked.groupBy("band", "key").agg(F.max("place").alias("hub"))
        ranked = ranked.join(hubs, ["band", "key"])
        pairs = ranked.select("text_id", F.col("hub.text_id").alias("other"), F.lit(number == 0).alias("first"))
        with_hub = pairs if with_hub is None else with_hub.union(pairs)
        ranked = materialize(ranked.filter("place < hub").drop("hub"))
    small = places.filter(F.col("n") <= SMALL_BUCKET).select("band", "key", "text_id")
    in_small = small.join(small.withColumnRenamed("text_id", "other"), ["band", "key"]).select("text_id", "other", F.lit(False).alias("first"))
    return with_hub.union(in_small.filter("text_id < other")).filter("text_id != other").select(
        F.greatest("text_id", "other").alias("a"), F.least("text_id", "other").alias("b"), "first").groupBy("a", "b").agg(
        F.max("first").alias("first"))


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are not in one group yet; a link inside a group would change nothing."""
    for side in ("a", "b"):
        pairs = pairs.join(groups.toDF(side, f"of_{side}"), side, "left")
    return pairs.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def run_counts(sets: DataFrame) -> np.ndarray:
    """About how many texts hold each run; runs whose hashes share one of RUN_SLOTS slots are counted together."""
    slots = sets.select(F.explode("runs").alias("run")).groupBy(F.pmod("run", F.lit(RUN_SLOTS)).alias("slot")).agg(
        F.count("*").alias("n")).toPandas()
    counts = np.zeros(RUN_SLOTS, np.int64)
    counts[slots["slot"].to_numpy()] = slots["n"]
    return counts


def first_runs(sets: DataFrame) -> DataFrame:
    """The runs of each text up to where less than SIMILARITY of it is left, the rarest first.

    Beside each run stands what is left from there on and the whole text, by
    number of runs and by weight.
    """
    counts = run_counts(sets)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for text_id, runs, weights in zip(batch["doc_id"].to_pylist(), batch["runs"], batch["weights"]):
                runs, weights = runs.values.to_numpy(), weights.values.to_numpy().astype(float)
                n = counts[runs % RUN_SLOTS]
                order = np.lexsort((runs, n))
                left = np.arange(len(runs), 0, -1.0), np.cumsum(weights[order][::-1])[::-1]
                reach = np.maximum(left[0] / len(runs), left[1] / weights.sum()) >= SIMILARITY - ROUNDING
                kept = np.flatnonzero(reach & (n[order] > 1))
                parts.append((np.full(len(kept), text_id), runs[order[kept]], left[0][kept], np.full(len(kept), float(len(runs))),
                              left[1][kept], np.full(len(kept), weights.sum())))
            if parts:
                yield frame(**dict(zip(("text_id", "run", *BOUNDS), map(np.concatenate, zip(*parts)))))

    return sets.filter(F.size("runs") > 0).mapInArrow(begin, "text_id long, run long, " + ", ".join(f"{c} double" for c in BOUNDS))


def rare_run_pairs(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of texts in different groups that can reach SIMILARITY, from their weighted runs.

    Two such texts have SIMILARITY of either's runs (or of their weight) in
    common. So with the runs of all texts in one order, they share a run among
    the first ones of each, up to where less than SIMILARITY of the text is
    left. The rarest runs come first, as few texts share them.

    Nothing before the first run that two texts share is common to them. So
    what is left from there on, in the text with less of it, bounds their
    similarity. Texts that have a widespread passage and little else in common
    are told apart by this, without a comparison.
    """
    places = materialize(first_runs(sets).join(groups.toDF("text_id", "group"), "text_id", "left")
                         .withColumn("group", F.coalesce("group", "text_id")))
    # Texts of a run's main group meet only those of its other groups.
    main = places.groupBy("run", "group").agg(F.count("*").alias("n")).groupBy("run").agg(
        F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("groups")).filter("groups > 1")
    others = places.join(main, "run").filter("group != main").drop("main", "groups")
    partners = places.select("run", *[F.col(c).alias(f"other_{c}") for c in ("text_id", "group", *BOUNDS)])

    def reaches(name: str) -> Column:
        common = F.least(f"{name}_left", f"other_{name}_left")
        return common >= (SIMILARITY - ROUNDING) * (F.col(f"{name}_all") + F.col(f"other_{name}_all") - common)

    met = others.join(partners, (others["run"] == partners["run"]) & (F.col("group") != F.col("other_group"))
                      & (reaches("runs") | reaches("weight")))
    return met.select(F.greatest("text_id", "other_text_id").alias("a"), F.least("text_id", "other_text_id").alias("b")).distinct()


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The larger of the weighted and the plain Jaccard similarity of two sorted weighted sets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum()
    return max(common / (a[1].sum() + b[1].sum() - common), len(i) / (len(a[0]) + len(b[0]) - len(i)))


def weighted_sets(docs: DataFrame, pairs: DataFrame, rarity: Rarity) -> DataFrame:
    """Weighted runs of every document in the pairs: doc_id, runs, weights."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], PLAIN_WORDS):
                runs, weights, doc = weighted_shingles(block, rarity)
                cuts = np.searchsorted(doc, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][block.first_row:block.first_row + len(block)],
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(runs.astype(np.int64))),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(weights.astype(np.float32)))],
                    ["doc_id", "runs", "weights"])

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Few texts are compared. A table of at most ID_SLOTS hashed ids drops most others
    # while they are scanned, so that only the rest is shuffled for the exact join.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)).alias("slot")
    near = docs.select("doc_id", "text", slot).join(F.broadcast(needed.select(slot).distinct()), "slot", "left_semi")
    return materialize(near.drop("slot").join(needed, "doc_id", "left_semi").mapInArrow(
        shingles, "doc_id long, runs array<long>, weights array<float>"))


def similar_pairs(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose similarity reaches SIMILARITY, from their weighted runs."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for side in ("a", "b"):
                sets.append([(np.asarray(r.values), np.asarray(w.values))
                             for r, w in zip(batch[f"{side}_runs"], batch[f"{side}_weights"])])
            alike = np.fromiter((similarity(x, y) >= SIMILARITY for x, y in zip(*sets)), bool, batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    # The hub (many pairs) is joined last, so each other text travels to it once.
    return pairs.join(sets.toDF("a", "a_runs", "a_weights"), "a").join(sets.toDF("b", "b_runs", "b_weights"), "b") \
        .mapInArrow(compare, "a long, b long")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group of every document: columns doc_id and group_id, the group's smallest doc_id.

    A group holds documents linked by equal texts or by a similarity of 0.8 or
    more, directly or through others. A document like no other is its own
    group. Null and empty texts are equal; texts without a word are grouped
    only with equal ones. Each input row gives one row.
    """
    docs = docs.select("doc_id", "text")
    rarity = Rarity(docs)
    signed = materialize(text_signatures(docs, rarity))
    # One document stands for all with its text; its bands are theirs too.
    texts = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    bands = signed.join(texts, F.col("doc_id") == F.col("text_id"), "left_semi").dropDuplicates(["doc_id"]) \
        .select(F.col("doc_id").alias("text_id"), "bands")
    places = shared_buckets(bands)
    pairs = materialize(candidate_pairs(places))
    sets = weighted_sets(docs, pairs, rarity)
    groups = connected_components(similar_pairs(sets, pairs.filter("first").select("a", "b")))
    others = materialize(between_groups(pairs.filter("not first").select("a", "b"), groups))
    groups = connected_components(groups.toDF("a", "b").union(similar_pairs(sets, others)))
    crowded = places.filter(F.col("n") > SMALL_BUCKET).select(F.col("text_id").alias("doc_id")).distinct()
    apart = materialize(rare_run_pairs(sets.join(crowded, "doc_id", "left_semi"), groups))
    groups = connected_components(groups.toDF("a", "b").union(similar_pairs(sets, apart))).toDF("text_id", "component")
    texts = texts.join(groups, "text_id", "left").select(
        "digest", F.coalesce("component", "text_id").alias("group_id"))
    return signed.select("doc_id", "digest").join(texts, "digest").select("doc_id", "group_id")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every row of the documents table."""
    return duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
