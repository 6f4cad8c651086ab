"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over fixed-length windows of bytes; each
filter's largest response in a window feeds a softmax over the languages. The
network is trained in numpy on labelled texts and applied to every window of
every text; a text's language is the one with the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import TextBlock, frame, text_blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts of each language that the network learns from, on average.
TEXTS_PER_LANGUAGE = 600
WINDOWS_PER_TEXT = 4
EPOCHS = 12
UNKNOWN = "und"
#: Windows convolved at a time.
BATCH = 128
_LETTER = regex.compile(r"\p{L}")
_ASCII_LETTER = regex.compile(rb"[A-Za-z]")


def text_windows(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each window (zero behind a text's end) and the text it belongs to."""
    counts = -(-(block.ends - block.begins) // WINDOW)
    doc = np.repeat(np.arange(len(block)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (block.begins[doc] + inside * WINDOW)[:, None] + np.arange(WINDOW)
    return np.where(at < block.ends[doc][:, None], block.data[np.minimum(at, len(block.data) - 1)], 0), doc


class ByteNetwork:
    """Convolution over bytes, largest response, softmax."""

    def __init__(self, n_languages: int, seed: int = 5):
        draw = np.random.default_rng(seed)
        # A filter of width w is a table of 256 weights for each of its w bytes.
        self.filters = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, n_languages)).astype(np.float32)
        self.offset = np.zeros(n_languages, np.float32)

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for width, table in zip(WIDTHS, self.filters):
            n = windows.shape[1] - width + 1
            total = table[0].take(windows[:, :n], axis=0)
            for k in range(1, width):
                total += table[k].take(windows[:, k:n + k], axis=0)
            yield total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.output + self.offset
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        found = [self._softmax(np.concatenate([r.max(axis=1) for r in self._responses(windows[k:k + BATCH])], axis=1))
                 for k in range(0, len(windows), BATCH)]
        return np.concatenate(found) if found else np.empty((0, len(self.offset)), np.float32)

    def fit(self, windows: np.ndarray, languages: np.ndarray, epochs: int = EPOCHS, seed: int = 6) -> None:
        """Adam on the cross-entropy; only a filter's best place in a window gets a gradient."""
        draw = np.random.default_rng(seed)
        weights = [*self.filters, self.bias, self.output, self.offset]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for k in range(0, len(order), BATCH):
                rows = order[k:k + BATCH]
                own = windows[rows]
                best, places = [], []
                for response in self._responses(own):
                    place = response.argmax(axis=1)
                    places.append(place)
                    best.append(np.take_along_axis(response, place[:, None, :], axis=1)[:, 0])
                pooled = np.concatenate(best, axis=1)
                error = self._softmax(pooled)
                error[np.arange(len(rows)), languages[rows]] -= 1
                error /= len(rows)
                active = np.maximum(pooled + self.bias, 0)
                back = (error @ self.output.T) * (active > 0)
                slopes = []
                for table, place, part in zip(self.filters, places, np.split(back, len(WIDTHS), axis=1)):
                    slope = np.zeros_like(table)
                    for j in range(len(table)):
                        bytes_there = np.take_along_axis(own, place + j, axis=1)
                        np.add.at(slope[j], (bytes_there, np.arange(FILTERS)), part)
                    slopes.append(slope)
                step += 1
                for w, g, m, v in zip(weights, [*slopes, back.sum(0), active.T @ error, error.sum(0)], first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)


def train_language_network(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[ByteNetwork, list[str]]:
    """Fit the network on a hash sample of about ``texts_per_language`` texts of each language."""
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return ByteNetwork(1), [UNKNOWN]
    dice = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, texts_per_language / counts[k])])
    sample = labelled.filter(dice < share[F.col("lang")]).select("lang", "text").toArrow()
    index = {name: k for k, name in enumerate(languages)}
    draw, windows, targets = np.random.default_rng(4), [], []
    of_text = np.array([index[x] for x in sample["lang"].to_pylist()], np.int64)
    for chunk, first in zip(sample["text"].chunks, np.cumsum([0] + [len(c) for c in sample["text"].chunks])):
        for block in text_blocks(chunk):
            own, doc = text_windows(block)
            some = draw.permutation(len(doc))
            place = np.argsort(doc[some], kind="stable")
            some = some[place]
            nth = np.arange(len(some)) - np.searchsorted(doc[some], doc[some])
            some = some[nth < WINDOWS_PER_TEXT]
            windows.append(own[some])
            targets.append(of_text[first + block.first_row + doc[some]])
    network = ByteNetwork(len(languages))
    if windows:
        network.fit(np.concatenate(windows), np.concatenate(targets))
    return network, languages


def _has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text) or _LETTER.search(text.decode("utf-8", "replace")))


def predict_language(docs: DataFrame, network: ByteNetwork, languages: list[str]) -> DataFrame:
    """Language and its mean probability over all windows of each text.

    A null text, and one without a letter, gets ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                windows, doc = text_windows(block)
                chances = network.probabilities(windows)
                sums = np.stack([block.per_doc(doc, chances[:, k]) for k in range(len(languages))], axis=1)
                mean = sums / np.maximum(block.per_doc(doc), 1)[:, None]
                best = mean.argmax(axis=1)
                known = np.fromiter(map(_has_letter, block.texts), bool, len(block))
                yield frame(doc_id=batch["doc_id"][block.first_row:block.first_row + len(block)],
                            lang_pred=[languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                            score=np.where(known, np.clip(mean.max(axis=1), 0, 1), 0.0))

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network, languages = train_language_network(docs.filter(~held_out))
    return predict_language(docs, network, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
