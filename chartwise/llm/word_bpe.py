"""BPE encoding and decoding with word-end tokens, by walking a trie of words.

A BPE encoding has a useful property: the tokens of a prefix are settled by
its last token alone. The distinct new words of a batch are taken in sorted
order, which is a depth-first walk of their trie; each node keeps the last
token of its prefix, so a prefix that many words share is encoded once.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .token_counts import byte_characters, read_vocabulary
from .words import TextBlock, frame, handed_on, text_blocks

WORD_END = "</w>"
#: Distinct words, and token pairs, that a worker keeps; beyond them the memory is emptied.
REMEMBERED = 500_000

#: The vocabulary's published split pattern; a newline stands between chunks.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f"
                        r"\u205f\u3000\p{L}\p{N}]+|\n")


class WordBpe:
    """Encodes and decodes texts under one vocabulary file (its JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.merge_rank: dict[int, int] = {}
        #: The two tokens that a merge joins to a token, and the rank of that merge.
        self.parts: dict[int, tuple[int, int, int]] = {}
        spelled: dict[int, tuple[bytes, bool]] = {}
        for character, byte in byte_characters().items():
            spelled[vocabulary[character]] = bytes([byte]), False
            spelled[vocabulary[character + WORD_END]] = bytes([byte]), True
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merge_rank[a << 32 | b] = rank
            self.parts[whole] = a, b, rank
            spelled[whole] = spelled[a][0] + spelled[b][0], spelled[b][1]
        reached = set()
        for token, (spelling, ends) in spelled.items():
            if token in self.parts:
                a, b, rank = self.parts[token]
                if a not in reached or b not in reached or not self._stay_apart(a, b, rank):
                    continue
            reached.add(token)
            (self.final if ends else self.inner)[spelling] = token
        #: Every end of a token: a longer end of a word is only tried while the shorter is one.
        self.tails = {t[k:] for t in [*self.inner, *self.final] for k in range(len(t))}
        self.apart: dict[int, bool] = {}
        self._forget_words()

    def _forget_words(self) -> None:
        """Empty the memory of words: sorted hashes, and where each word's token ids lie in one array."""
        self.known, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.begins, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def _remember(self, keys: np.ndarray, ids: list[tuple[int, ...]]) -> None:
        """Keep the token ids of new words, given by their sorted hashes."""
        at = np.searchsorted(self.known, keys)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.known = np.insert(self.known, at, keys)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate((self.ids, np.fromiter((i for word in ids for i in word), np.uint32, int(sizes.sum()))))

    def _stay_apart(self, a: int, b: int, before: int) -> bool:
        """Whether no merge of a rank below ``before`` joins the end of token a to the start of token b."""
        ranks, parts = self.merge_rank, self.parts
        # Down the right edge of a and the left edge of b, each token with the rank of the merge that absorbs it.
        x, x_until = a, before
        while True:
            y, y_until = b, before
            while True:
                rank = ranks.get(x << 32 | y)
                if rank is not None and rank < x_until and rank <= y_until and rank < before:
                    return False
                if y not in parts:
                    break
                y, _, y_until = parts[y]
            if x not in parts:
                return True
            _, x, x_until = parts[x]

    def _last_token(self, text: bytes, tokens: dict[bytes, int], last: list[int]) -> tuple[int, int]:
        """The token that ends the encoding of ``text``, and where it starts.

        ``last`` holds the last token of each shorter prefix.
        """
        end, fits, tails = len(text), self.apart, self.tails
        found = []
        for start in range(end - 1, -1, -1):
            tail = text[start:]
            if tail in tokens:
                found.append(start)
            if tail not in tails:
                break
        for start in reversed(found):
            token = tokens[text[start:]]
            if not start:
                return token, start
            pair = last[start] << 32 | token
            apart = fits.get(pair)
            if apart is None:
                apart = fits[pair] = self._stay_apart(last[start], token, len(self.merge_rank))
            if apart:
                return token, start
        raise ValueError("no encoding: the vocabulary lacks a byte")

    def encode_words(self, words: set[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Token ids of each distinct word."""
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        found = {}
        before = b""
        last, starts = [-1], [0]  # of each prefix of the current path: its last token, and where that starts
        for word in sorted(words):
            shared = 0
            for shared, (x, y) in enumerate(zip(before, word)):
                if x != y:
                    break
            else:
                shared = min(len(before), len(word))
            del last[shared + 1:], starts[shared + 1:]
            for end in range(len(last), len(word)):
                token, start = self._last_token(word[:end], self.inner, last)
                last.append(token)
                starts.append(start)
            token, at = self._last_token(word, self.final, last)
            ids = [token]
            while at:
                ids.append(last[at])
                at = starts[at]
            found[word] = tuple(reversed(ids))
            before = word
        return found

    def encode_chunks(self, chunks: list[str]) -> list[tuple[int, ...]]:
        """Token ids of each chunk of non-space characters."""
        joined = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower()
        pieces = [p.encode() for p in _PIECES.findall(joined)]
        ids = self.encode_words(set(pieces) - {b"\n"})
        out, held = [], []
        for piece in pieces:
            if piece == b"\n":
                out.append(tuple(held))
                held = []
            else:
                held.extend(ids[piece])
        return [*out, tuple(held)]

    def encode_special(self, chunk: str) -> tuple[int, ...]:
        """Token ids of a chunk that holds special strings; each is its own token."""
        parts = self.split_special.split(chunk)
        plain = iter(self.encode_chunks(parts[::2]))
        return tuple(i for k, part in enumerate(parts) for i in ((self.special[part],) if k % 2 else next(plain)))

    def encode_block(self, block: TextBlock) -> list[np.ndarray]:
        """Token ids of each text of a block."""
        keys, first, index = np.unique(block.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget_words()
        new = np.flatnonzero(~np.isin(keys, self.known, assume_unique=True))
        if len(new):
            at = first[new]
            chunks = [block.buffer[a:b].decode("utf-8", "replace")
                      for a, b in zip(block.starts[at].tolist(), block.stops[at].tolist())]
            ids = self.encode_chunks(chunks)
            for k, chunk in enumerate(chunks):
                if "<|" in chunk and self.split_special.search(chunk):
                    ids[k] = self.encode_special(chunk)
            self._remember(keys[new], ids)
        of_word = np.searchsorted(self.known, keys)
        begins, sizes = self.begins[of_word], self.sizes[of_word]
        counts = sizes[index]
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        tokens = self.ids[np.repeat(begins[index], counts) + inside]
        return np.split(tokens, np.cumsum(block.per_doc(block.doc, counts if len(counts) else None)).astype(np.int64)[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own spelling, one space between two; this vocabulary has no other decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every text and the text they decode to: doc_id, token_ids, decoded.

    The ids are packed as little-endian unsigned 32-bit integers.
    Null, empty and blank texts have no tokens and decode to an empty text.
    Special strings inside a text become their own token; none are added.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with handed_on(tokenizer_json, lambda: WordBpe(tokenizer_json)) as tokenizer:
            for batch in batches:
                for block in text_blocks(batch["text"]):
                    ids = tokenizer.encode_block(block)
                    yield frame(doc_id=batch["doc_id"][block.first_row:block.first_row + len(block)],
                                token_ids=[x.astype("<u4").tobytes() for x in ids],
                                decoded=[tokenizer.decode(x) for x in ids])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids binary, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the packed ids and of the decoded text."""
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the encoding and decoding of every row of the documents table."""
    return token_digests(encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"),
                                      read_vocabulary("word_bpe_49k.json", tokenizer_dir)))
