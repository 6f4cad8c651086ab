"""Whole texts as flat numpy arrays: words, their hashes, and runs of words.

Arrow batches are cut into blocks of about 256 kilobytes (a longer text is
a block of its own), so an operator's arrays stay small whatever a batch holds.
A word is a run of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
NEWLINE = 10

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte tables for TextBlock: A-Z in lower case, and that with ASCII punctuation as spaces.
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32
PLAIN_WORDS = LOWER_CASE.copy()
PLAIN_WORDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers; as many as a usual block needs are kept, those for a longer text are not."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        np.multiply.accumulate(steps, out=steps)
        if n > BLOCK_BYTES + 1:
            return steps
        _powers[base] = steps
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class TextBlock:
    """Some texts in one byte array, each followed by a newline."""

    def __init__(self, texts: list[bytes], first_row: int = 0, table: np.ndarray | None = None):
        self.texts, self.first_row = texts, first_row
        self.buffer = b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(self.buffer, np.uint8)
        if table is not None:
            self.data = table[self.data]
        self.ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        self.begins = np.concatenate(([0], self.ends[:-1] + 1))
        space = _IS_SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate(([0], edges))
        self.space = space
        self.starts, self.stops = edges[0::2], edges[1::2]
        self.doc = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.starts, np.append(self.begins, len(space)))))

    def __len__(self) -> int:
        return len(self.texts)

    def hashes(self, starts: np.ndarray | None = None, stops: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each span of bytes (default: of each word)."""
        starts, stops = (self.starts, self.stops) if starts is None else (starts, stops)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers_of(_BASE, len(self.data)), out=sums[1:])
        return mix((sums[stops] - sums[starts]) * _powers_of(_BASE_INVERSE, len(self.data))[starts])

    def per_doc(self, doc: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum of weights (default: number of entries) for each text."""
        return np.bincount(doc, weights, len(self.texts))


def windows(word_hashes: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and where each run starts."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(doc[:n] == doc[size - 1:])
    runs = word_hashes[:n].copy()
    for k in range(1, size):
        runs = runs * np.uint64(_BASE) + word_hashes[k:n + k]
    return mix(runs[at]), at


#: What a worker's last task left for the next one of its kind.
_handed_on: dict = {}


@contextmanager
def handed_on(key: str, make: Callable[[], object]) -> Iterator:
    """An object that a worker's tasks use one after another; the first of them makes it.

    Workers live on from job to job. So that it does not add to the memory of
    later jobs, tasks of another kind drop it as soon as they read texts.
    """
    held = _handed_on.pop(key) if key in _handed_on else make()
    yield held
    _handed_on[key] = held


def text_blocks(column: pa.Array, table: np.ndarray | None = None) -> Iterator[TextBlock]:
    """The texts of an Arrow column in order; null counts as empty. ``table`` replaces each byte."""
    _handed_on.clear()
    held, size, first = [], 0, 0
    for row, text in enumerate(column.cast(pa.binary())):
        value = text.as_py() or b""
        if held and size + len(value) > BLOCK_BYTES:
            yield TextBlock(held, first, table)
            held, size, first = [], 0, row
        held.append(value)
        size += len(value) + 1
    if held:
        yield TextBlock(held, first, table)


def frame(**columns) -> pa.RecordBatch:
    """A record batch from arrays named by their column."""
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})
