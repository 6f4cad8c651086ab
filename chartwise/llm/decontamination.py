"""Benchmark passages in documents, also paraphrased, by latent semantic retrieval.

Documents are read as overlapping passages. A passage is the TF-IDF vector of
its telling words, the rarer half of some benchmark item's words. Spark sums
a randomised range finder over all passages, which gives the leading singular
directions of the passage matrix; in that latent space each passage is
compared with every item by cosine. What is close is checked word by word:
the longest common subsequence must hold most of the item, and the words that
the item hinges on (its answer, where it has one) must be there.

The benchmark is held in memory by every task; it is a fixed set of questions,
not something that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import PLAIN_WORDS, TextBlock, frame, text_blocks

PASSAGE, STEP = 24, 12
RANK = 48
LEAST_COSINE = 0.4
#: Share of an item's words in common order, and of its telling words, that make a match.
LEAST_SEQUENCE, LEAST_ANSWER = 0.6, 0.5
#: Telling words that a passage needs to be looked at; items with fewer lower it.
LEAST_TELLING = 3


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        met = row & places.get(word, 0)
        row = ((row + met) | (row - met)) & full
    return len(item) - row.bit_count()


class Benchmark:
    """Items as word hashes, their telling words, and those words' weights."""

    def __init__(self, rows: list[tuple[int, str]]):
        rows = [(i, t.encode()) for i, t in rows if i is not None and t]
        block = TextBlock([t for _, t in rows] or [b""], 0, PLAIN_WORDS)
        words = np.split(block.hashes(), np.cumsum(block.per_doc(block.doc))[:-1])
        kept = [k for k in range(len(rows)) if len(words[k])]
        self.ids = np.array([rows[k][0] for k in kept], np.int64)
        self.items = [words[k] for k in kept]
        self.words = np.unique(np.concatenate([*self.items, np.empty(0, np.uint64)]))
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.words & np.uint64(0xFFFFF)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the benchmark's words in an array of hashes, and which words they are."""
        near = np.flatnonzero(self.filter[hashes & np.uint64(0xFFFFF)])
        if not len(near):
            return near, near
        at = np.minimum(np.searchsorted(self.words, hashes[near]), len(self.words) - 1)
        hit = self.words[at] == hashes[near]
        return near[hit], at[hit]

    def weigh(self, frequencies: np.ndarray, total: int) -> None:
        """Set each word's weight from the documents that hold it, and keep the telling ones."""
        idf = np.log((total + 1) / (frequencies + 1)) + 0.01
        telling = np.zeros(len(self.words), bool)
        self.telling = []
        for item in self.items:
            own = np.unique(np.searchsorted(self.words, item))
            own = own[np.argsort(-idf[own], kind="stable")][:(len(own) + 1) // 2]
            telling[own] = True
            self.telling.append(set(self.words[own].tolist()))
        self.needed = min([LEAST_TELLING, *map(len, self.telling)])
        self.words, self.weights = self.words[telling], idf[telling]
        self.filter[:] = False
        self.filter[self.words & np.uint64(0xFFFFF)] = True

    def passages(self, block: TextBlock, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Passages with enough telling words: their first word and text, and their (passage, word) entries."""
        at, word = self.find(hashes)
        sizes = block.per_doc(block.doc)
        first = np.cumsum(sizes) - sizes
        # Every word lies in the passage that starts in its own step and in the one before.
        step = (at - first[block.doc[at]]) // STEP
        starts = first[block.doc[at]] + step * STEP
        both = np.concatenate([starts, (starts - STEP)[step > 0]])
        words = np.concatenate([word, word[step > 0]])
        keys = np.unique(both * np.int64(len(self.words)) + words)
        passage, word = keys // max(len(self.words), 1), keys % max(len(self.words), 1)
        found, index, counts = np.unique(passage, return_inverse=True, return_counts=True)
        enough = counts >= self.needed
        renumbered = np.cumsum(enough) - 1
        entries = enough[index]
        return found[enough], block.doc[found[enough]] if len(found) else found, renumbered[index[entries]], word[entries]

    def project(self, basis: np.ndarray, passage: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        """Unit vectors of passages in the latent space."""
        begins = np.searchsorted(passage, np.arange(n))
        vectors = np.add.reduceat(basis[word] * self.weights[word, None], begins) if n else np.empty((0, basis.shape[1]))
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def item_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The (item, word) entries of the benchmark's own vectors."""
        own = [np.searchsorted(self.words, np.array(sorted(t), np.uint64)) for t in self.telling]
        return np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate(own)


def word_frequencies(docs: DataFrame, benchmark: Benchmark) -> tuple[np.ndarray, int]:
    """Documents that hold each benchmark word, and all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, texts = np.zeros(len(benchmark.words) + 1, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for block in text_blocks(batch["text"], PLAIN_WORDS):
                at, word = benchmark.find(block.hashes())
                held = np.unique(block.doc[at] * np.int64(len(benchmark.words)) + word) % len(benchmark.words)
                totals[:-1] += np.bincount(held, minlength=len(benchmark.words))
        totals[-1] = texts
        yield frame(word=np.arange(len(totals)), n=totals)

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(benchmark.words) + 1, np.int64)
    totals[found["word"].to_numpy(np.int64)] = found["n"].to_numpy()
    return totals[:-1], int(totals[-1])


def latent_basis(docs: DataFrame, benchmark: Benchmark, seed: int = 19) -> np.ndarray:
    """Leading right singular directions (columns) of the matrix of all passages and items.

    Randomised range finder: with A the matrix and G random, the columns of
    A'(A G) span them. Each task adds up its own passages' part.
    """
    size = len(benchmark.words)
    random = np.random.default_rng(seed).normal(size=(size, RANK))
    names = [f"d{k}" for k in range(RANK)]

    def part(passage: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        if not n:
            return np.zeros((size, RANK))
        weights = benchmark.weights[word, None]
        sketch = np.add.reduceat(random[word] * weights, np.searchsorted(passage, np.arange(n)))
        order = np.argsort(word, kind="stable")
        present, begins = np.unique(word[order], return_index=True)
        total = np.zeros((size, RANK))
        total[present] = np.add.reduceat((sketch[passage] * weights)[order], begins)
        return total

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, RANK))
        for batch in batches:
            for block in text_blocks(batch["text"], PLAIN_WORDS):
                starts, _, passage, word = benchmark.passages(block, block.hashes())
                total += part(passage, word, len(starts))
        yield frame(word=np.arange(size), **{name: total[:, k] for k, name in enumerate(names)})

    schema = ", ".join(["word long", *(f"{name} double" for name in names)])
    found = docs.select("text").mapInArrow(add_up, schema).groupBy("word").agg(
        *[F.sum(name).alias(name) for name in names]).toPandas().sort_values("word")
    total = part(*benchmark.item_entries(), len(benchmark.items))
    total[found["word"].to_numpy(np.int64)] += found[names].to_numpy()
    return np.linalg.qr(total)[0]


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, cosine, common_share.

    ``items`` needs ``item_id`` and ``text``. One row for each document row and
    item found in it; documents without one do not appear. Null and empty
    texts, on either side, match nothing.
    """
    benchmark = Benchmark([tuple(r) for r in items.select("item_id", "text").collect()])
    schema = "doc_id long, item_id long, cosine double, common_share double"
    if not len(benchmark.ids):
        return docs.sparkSession.createDataFrame([], schema)
    docs = docs.select("doc_id", "text")
    benchmark.weigh(*word_frequencies(docs, benchmark))
    basis = latent_basis(docs, benchmark)
    targets = benchmark.project(basis, *benchmark.item_entries(), len(benchmark.items))
    items_as_lists = [item.tolist() for item in benchmark.items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for block in text_blocks(batch["text"], PLAIN_WORDS):
                hashes = block.hashes()
                starts, doc, passage, word = benchmark.passages(block, hashes)
                cosines = benchmark.project(basis, passage, word, len(starts)) @ targets.T
                ends = np.cumsum(block.per_doc(block.doc)).astype(np.int64)
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for p, k in zip(*np.nonzero(cosines >= LEAST_COSINE)):
                    item, row = items_as_lists[k], int(doc[p])
                    first = int(ends[row - 1]) if row else 0
                    near = hashes[max(first, starts[p] - len(item)):min(ends[row], starts[p] + PASSAGE + len(item))].tolist()
                    telling = benchmark.telling[k]
                    if len(telling.intersection(near)) < LEAST_ANSWER * len(telling):
                        continue
                    share = common_subsequence(item, near) / len(item)
                    if share >= LEAST_SEQUENCE:
                        best[row, k] = max(best.get((row, k), (0.0, 0.0)), (share, float(cosines[p, k])))
                rows = [r + block.first_row for r, _ in best]
                yield frame(doc_id=ids.take(pa.array(rows, pa.int64())), item_id=benchmark.ids[[k for _, k in best]]
                            if best else np.empty(0, np.int64),
                            cosine=np.array([c for _, c in best.values()], float),
                            common_share=np.array([s for s, _ in best.values()], float))

    return docs.mapInArrow(search, schema)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return contaminated_documents(spark.read.parquet(f"{base_dir}/documents.parquet"),
                                  spark.read.parquet(f"{base_dir}/benchmark.parquet"))
