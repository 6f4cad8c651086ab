"""Log-probabilities of whole texts under a log-bilinear neural language model.

The most frequent words and the end of a text are outcomes of their own; all
other words fall into classes by their last letters. A word's vector, mapped
by one matrix, predicts the vector of the next outcome. The vectors are
trained with noise-contrastive estimation on the corpus's counts of
neighbouring outcomes, and one matrix product then normalises every context.
Inside a class a word has its discounted share of the class's counts, and the
rest of the class is left to words never seen.

Word counts cover all training texts. Those of frequent words travel to the
tasks (a bounded number); those of all others are joined in by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .words import LOWER_CASE, TextBlock, frame, mix, text_blocks

#: Outcomes: the text's end, the most frequent words, and classes by last letters.
OUTCOMES, ENDINGS = 512, 96
TOP_WORDS = OUTCOMES - ENDINGS - 1
END = 0
#: A word is frequent if it is at least one of so many tokens; so there are no more of them.
FREQUENT = 4_000_000
DISCOUNT = 0.75
DIMENSIONS, STEPS, NOISE = 32, 400, 10.0


def ending_class(block: TextBlock) -> np.ndarray:
    """The outcome that each word belongs to by its last two bytes, unless it has its own."""
    last = block.data[block.stops - 1].astype(np.uint64)
    before = block.data[np.maximum(block.stops - 2, block.starts)].astype(np.uint64)
    return 1 + TOP_WORDS + (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word in all texts: columns word (hash), ending, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, endings = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for block in text_blocks(batch["text"], LOWER_CASE):
                found.append(block.hashes())
                endings.append(ending_class(block))
            words, first, n = np.unique(np.concatenate(found), return_index=True, return_counts=True)
            yield frame(word=words.astype(np.int64), ending=np.concatenate(endings)[first].astype(np.int32), n=n)

    return docs.select("text").mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary:
    """Frequent words with their counts and outcomes, and the totals of every class."""

    def __init__(self, counts: DataFrame, texts: int):
        totals = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        self.texts, self.distinct, self.tokens = texts, totals[0] + 1, totals[1] + texts
        frequent = counts.filter(F.col("n") * FREQUENT >= self.tokens).toPandas().sort_values(["n", "word"], ascending=[False, True])
        outcome = frequent["ending"].to_numpy(np.int64).copy()
        outcome[:TOP_WORDS] = 1 + np.arange(len(outcome[:TOP_WORDS]))
        order = np.argsort(frequent["word"].to_numpy())
        self.words, self.counts = frequent["word"].to_numpy()[order], frequent["n"].to_numpy()[order]
        self.outcomes = outcome[order]
        top = frequent[:TOP_WORDS].groupby("ending")["n"].agg(["sum", "count"])
        #: Occurrences and distinct words of each class, without the words that are their own outcome.
        self.class_tokens, self.class_words = np.zeros(OUTCOMES), np.zeros(OUTCOMES)
        for ending, n, words in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
            own = top.loc[ending] if ending in top.index else {"sum": 0, "count": 0}
            self.class_tokens[ending], self.class_words[ending] = n - own["sum"], words - own["count"]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word among the frequent ones, and whether it is one."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words.astype(np.int64)), len(self.words) - 1)
        return at, self.words[at] == words.astype(np.int64)

    def outcome_pairs(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Outcome before each token, the token's own, and its text; the last tokens are the ends."""
        words, first, index = np.unique(block.hashes(), return_index=True, return_inverse=True)
        at, known = self.find(words)
        own = np.where(known, self.outcomes[at] if len(self.words) else 0, ending_class(block)[first])[index]
        new = np.ones(len(own), bool)
        new[1:] = block.doc[1:] != block.doc[:-1]
        before = np.where(new, END, np.concatenate(([END], own[:-1]))[:len(own)])
        last = np.full(len(block), END)
        last[block.doc[np.append(new[1:], True)[:len(own)]]] = own[np.append(new[1:], True)[:len(own)]]
        return np.concatenate([before, last]), np.concatenate([own, np.full(len(block), END)]), \
            np.concatenate([block.doc, np.arange(len(block))])


def count_outcome_pairs(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each outcome follows each other in all texts, as a matrix of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(OUTCOMES * OUTCOMES, np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"], LOWER_CASE):
                before, own, _ = vocabulary.outcome_pairs(block)
                totals += np.bincount(before * OUTCOMES + own, minlength=len(totals))
        pairs = np.flatnonzero(totals)
        yield frame(pair=pairs, n=totals[pairs])

    found = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.zeros(OUTCOMES * OUTCOMES)
    matrix[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy()
    return matrix.reshape(OUTCOMES, OUTCOMES)


def train_log_bilinear(pairs: np.ndarray, steps: int = STEPS, seed: int = 13) -> np.ndarray:
    """Natural log-probability of each outcome (column) after each outcome (row).

    Noise-contrastive estimation: tell each real next outcome from NOISE ones
    drawn by overall frequency. With counts at hand the expectation over the
    noise is taken exactly, so nothing is sampled.
    """
    draw = np.random.default_rng(seed)
    total = max(pairs.sum(), 1)
    noise = (pairs.sum(axis=0) + 0.5) / (total + 0.5 * len(pairs))
    real = pairs / total
    false = real.sum(axis=1, keepdims=True) * NOISE * noise
    log_noise = np.log(NOISE * noise)
    vectors = draw.normal(0, 0.1, (len(pairs), DIMENSIONS))
    context, bias = np.eye(DIMENSIONS), np.log(noise)
    weights = [vectors, context, bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        predicted = vectors @ context
        chance = 1 / (1 + np.exp(np.clip(log_noise - predicted @ vectors.T - bias, -50, 50)))
        error = real * (1 - chance) - false * chance
        slopes = [error.T @ predicted + error @ vectors @ context.T, vectors.T @ (error @ vectors), error.sum(axis=0)]
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    scores = vectors @ context @ vectors.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, log_probability: np.ndarray) -> DataFrame:
    """Token counts and log10-probabilities of every distinct (doc_id, text)."""
    size = vocabulary.tokens + vocabulary.distinct + 1
    transition = log_probability / np.log(10)
    tokens, words = vocabulary.class_tokens, vocabulary.class_words
    share = np.where(vocabulary.outcomes > TOP_WORDS,
                     np.log10((vocabulary.counts - DISCOUNT) / np.maximum(tokens[vocabulary.outcomes], 1)), 0.0)
    base = np.log10((vocabulary.counts + 1) / size)
    end_base = np.log10((vocabulary.texts + 1) / size)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], LOWER_CASE):
                ids = batch["doc_id"][block.first_row:block.first_row + len(block)]
                keys = block.hashes(block.begins, block.ends).astype(np.int64)
                hashes, n = block.hashes(), block.per_doc(block.doc) + 1
                before, own, doc = vocabulary.outcome_pairs(block)
                at, known = vocabulary.find(hashes)
                seen, at = block.doc[known], at[known]
                yield frame(doc_id=ids, text_key=keys, word=mix(keys.astype(np.uint64)).astype(np.int64),
                            ending=np.zeros(len(ids), np.int32), times=np.zeros(len(ids), np.int64),
                            n_tokens=n.astype(np.int64),
                            n_known=(block.per_doc(seen) + (vocabulary.texts > 0)).astype(np.int64),
                            base=block.per_doc(seen, base[at]) + end_base,
                            score=block.per_doc(doc, transition[before, own]) + block.per_doc(seen, share[at]))
                rare = np.flatnonzero(~known)
                _, first, times = np.unique(hashes[rare] ^ mix(block.doc[rare].astype(np.uint64)),
                                            return_index=True, return_counts=True)
                rare = rare[first]
                zeros = np.zeros(len(rare))
                yield frame(doc_id=ids.take(pa.array(block.doc[rare])), text_key=keys[block.doc[rare]],
                            word=hashes[rare].astype(np.int64), ending=ending_class(block)[rare].astype(np.int32),
                            times=times.astype(np.int64), n_tokens=zeros.astype(np.int64), n_known=zeros.astype(np.int64),
                            base=zeros, score=zeros)

    parts = docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, text_key long, word long, ending int, times long, n_tokens long, n_known long,"
               " base double, score double")
    classes = docs.sparkSession.createDataFrame(
        [(k, float(max(tokens[k], 1)), float(words[k])) for k in range(OUTCOMES)], "ending int, class_tokens double, class_words double")
    seen, times = F.coalesce("n", F.lit(0)), F.col("times")
    share_of_class = F.when(seen > 0, (seen - DISCOUNT) / F.col("class_tokens")) \
        .when(F.col("class_words") > 0, DISCOUNT * F.col("class_words") / F.col("class_tokens")).otherwise(1.0)
    # A row with times = 0 carries a text's own sums; repeated rows give as many of them.
    copies = F.sum(F.when(times == 0, 1).otherwise(0))
    return parts.join(counts.select("word", "n"), "word", "left").join(F.broadcast(classes), "ending") \
        .groupBy("doc_id", "text_key").agg(
            (F.sum("n_tokens") / copies).cast("long").alias("n_tokens"),
            (F.sum(F.col("n_known") + F.when(seen > 0, times).otherwise(0)) / copies).cast("long").alias("n_known"),
            (F.sum(F.col("base") + times * F.log10((seen + 1) / size)) / copies).alias("base_score"),
            (F.sum(F.col("score") + times * F.log10(share_of_class)) / copies).alias("score")).drop("text_key")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` by a model of the texts of ``training``.

    Columns: doc_id, n_tokens (words and one end), n_known, train_tokens,
    base_score (add-one unigram) and score, both log10. Null and empty texts
    are an end alone. Rows that repeat a doc_id and its text are scored once.
    """
    counts = materialize(count_words(training))
    vocabulary = Vocabulary(counts, training.count())
    model = train_log_bilinear(count_outcome_pairs(training, vocabulary))
    return score_texts(docs, counts, vocabulary, model).select(
        "doc_id", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
