"""Token counts under a byte-level BPE vocabulary, by merging arrays.

Texts are cut into chunks (a run of non-space characters with the space before
it) and white-space runs; each distinct one is counted once. The pre-tokens of
a batch lie end to end in one array, and every step merges, in all of them at
once, the pair that ranks lowest in each.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .words import TextBlock, frame, text_blocks

TOKEN_LIMIT = 1024
#: Distinct chunks whose counts a worker keeps; beyond it the memory is emptied.
REMEMBERED = 600_000
NO_MERGE = np.iinfo(np.int64).max

#: White space outside ASCII, as UTF-8; texts with any are cut by the full pattern.
_WIDE_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
#: The vocabulary's published split pattern, and the same for newline-separated chunks.
_SPLIT = regex.compile(rf"{_WORDS}|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SPLIT_CHUNKS = regex.compile(rf"{_WORDS}|[{_SPACE}]")


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class ByteBpe:
    """Counts the tokens of texts under one vocabulary file (its JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.first = np.zeros(256, np.int64)
        for character, byte in byte_characters().items():
            self.first[byte] = vocabulary[character]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)[self.ranks]
        special = [t["content"].encode() for t in spec["added_tokens"]]
        self.special = regex.compile(b"|".join(map(regex.escape, special)) or b"(?!)")
        self.unusual = regex.compile(b"|".join([_WIDE_SPACE, *map(regex.escape, special)]))
        self.seen: dict[int, int] = {}

    def count_symbols(self, pretokens: list[bytes]) -> np.ndarray:
        """Symbols that are left of each pre-token when no pair can merge any more."""
        counts = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        symbols = self.first[np.frombuffer(b"".join(pretokens), np.uint8)]
        owner = np.repeat(np.arange(len(pretokens)), counts)
        while len(symbols) > 1:
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.full(len(symbols), NO_MERGE)
            can = np.flatnonzero((self.pairs[at] == pair) & (owner[:-1] == owner[1:]))
            rank[can] = self.ranks[at[can]]
            begins = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(begins, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            chosen = np.flatnonzero((rank == lowest) & (rank < NO_MERGE))
            if not len(chosen):
                break
            # In a row of equal symbols the pairs overlap: take every second one.
            new_row = np.concatenate(([True], np.diff(chosen) != 1))
            place = np.arange(len(chosen))
            chosen = chosen[(place - np.maximum.accumulate(np.where(new_row, place, 0))) % 2 == 0]
            symbols[chosen] = self.merged[at[chosen]]
            np.subtract.at(counts, owner[chosen], 1)
            stay = lowest < NO_MERGE
            stay[chosen + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return counts

    def count_chunks(self, chunks: list[bytes]) -> np.ndarray:
        """Tokens of each chunk: non-space characters, maybe after one space."""
        pieces = _SPLIT_CHUNKS.findall(b"\n".join(chunks).decode("utf-8", "replace"))
        distinct = {p: k for k, p in enumerate(dict.fromkeys(pieces))}
        of_piece = self.count_symbols([p.encode() for p in distinct])
        index = np.fromiter(map(distinct.__getitem__, pieces), np.int64, len(pieces))
        breaks = index == distinct.get("\n", -1)
        return np.bincount(np.cumsum(breaks)[~breaks], of_piece[index[~breaks]], len(chunks)).astype(np.int64)

    def count_text(self, text: bytes) -> int:
        """Tokens of one text by the full pattern; a special string is one token."""
        parts = self.special.split(text)
        pieces = [p.encode() for part in parts for p in _SPLIT.findall(part.decode("utf-8", "replace"))]
        return len(parts) - 1 + int(self.count_symbols(pieces).sum())

    @staticmethod
    def spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Chunks, and the white space between them as the split pattern cuts it.

        Returns start, stop, text, and whether the span is a chunk.
        """
        spaced = (block.starts > 0) & (block.data[block.starts - 1] == 32)
        gaps = np.maximum(np.concatenate(([0], block.stops[:-1])), block.begins[block.doc])
        final = np.searchsorted(block.starts, block.ends) - 1  # each text's last word
        has_words = np.diff(final, prepend=-1) > 0
        tails = block.begins.copy()
        tails[has_words] = block.stops[final[has_words]]
        groups = [
            (block.starts - spaced, block.stops, block.doc),
            (gaps, block.starts - 1, block.doc),  # white space before a chunk, without its last character
            (np.maximum(gaps, block.starts - 1), block.starts - spaced, block.doc),  # that one, unless in the chunk
            (tails, block.ends, np.arange(len(block))),  # white space that ends a text
        ]
        starts, stops, doc = (np.concatenate(parts) for parts in zip(*groups))
        full = np.flatnonzero(stops > starts)
        return starts[full], stops[full], doc[full], full < len(block.starts)

    def count_block(self, block: TextBlock) -> np.ndarray:
        """Tokens of each text of a block."""
        starts, stops, doc, is_chunk = self.spans(block)
        keys, first, index = np.unique(block.hashes(starts, stops), return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = np.array([k for k, key in enumerate(keys) if key not in self.seen], np.int64)
        for chunks, count in ((True, self.count_chunks), (False, self.count_symbols)):
            own = new[is_chunk[first[new]] == chunks]
            if len(own):
                spans = [block.buffer[a:b] for a, b in zip(starts[first[own]].tolist(), stops[first[own]].tolist())]
                self.seen.update(zip([keys[k] for k in own.tolist()], count(spans).tolist()))
        of_span = np.fromiter(map(self.seen.__getitem__, keys), np.int64, len(keys))
        totals = block.per_doc(doc, of_span[index] if len(keys) else None).astype(np.int64)
        if self.unusual.search(block.buffer):
            for row, text in enumerate(block.texts):
                if self.unusual.search(text):
                    totals[row] = self.count_text(text)
        return totals


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> ByteBpe:
    return ByteBpe(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    Null and empty texts have no tokens. Special strings inside a text count
    as one token each; none are added. Repeated rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                tokens = tokenizer.count_block(block)
                yield frame(doc_id=batch["doc_id"][block.first_row:block.first_row + len(block)],
                            n_bytes=block.ends - block.begins, n_tokens=tokens, over_limit=tokens > limit)

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file's text; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every row of the documents table."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"),
                        read_vocabulary("byte_bpe_50k.json", tokenizer_dir))
