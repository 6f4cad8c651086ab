"""Conversations as training windows of a bounded number of tokens.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings inside a role or text get a backslash after their first character, so
no text can open or close a turn; ``unescape`` takes it out again.

Running sums of the turns' tokens tell how many whole turns fit a window. A
conversation that needs more windows repeats its leading system turn in each,
then the last few turns before the new ones. The loss mask covers the
assistant's texts where they are new, so each is learned from once.

Turns are dealt out by conversation and stretch of turn numbers, so that one
endless conversation is split over many tasks. Each stretch is also sent what
it repeats from the turns before it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .token_counts import ByteBpe, read_vocabulary
from .words import text_blocks

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Tokens of a turn besides those of its role and text: the three marks.
MARKS = 3
#: What opens a control string of the common chat templates, and how it goes on.
_OPENS, _GOES_ON = r"[<\[]", r"\||/?s>|/?SYS>>|/?INST\]"
_ESCAPED = re.compile(rf"({_OPENS})\\(\\*(?:{_GOES_ON}))")

BUDGET = 1024
HISTORY_TOKENS = 256
HISTORY_TURNS = 4
#: Turn numbers that are written by one task.
STRETCH = 1024
#: Tokens that are held before windows are written.
HELD_TOKENS = 1 << 20
WINDOWS_PER_BATCH = 500

#: Why a stretch holds a turn: as the conversation's first, as history, or as its own.
LEAD, PAST, OWN = range(3)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_OPENS})(\\*(?:{_GOES_ON}))", r"$1\\$2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def choose_spans(tokens: np.ndarray, begin: int, room: int, history_tokens: int, history_turns: int) -> list[tuple[int, int, int]]:
    """Whole turns for each window: first repeated turn, first new turn, end.

    New turns start at ``begin``. A window takes as many as fit ``room``, at
    least one, so only a turn that is itself too long exceeds it. Repeated turns stay
    within both history limits and never crowd out the first new turn.
    """
    sums = np.concatenate(([0], np.cumsum(tokens)))
    spans = []
    while begin < len(tokens):
        spare = max(0, min(history_tokens, room - int(tokens[begin])))
        past = max(int(np.searchsorted(sums, sums[begin] - spare)), begin - history_turns)
        end = max(int(np.searchsorted(sums, sums[past] + room, "right")) - 1, begin + 1)
        spans.append((past, begin, end))
        begin = end
    return spans


def placed_turns(turns: DataFrame) -> DataFrame:
    """Every turn in its stretch, and the turns that later stretches repeat: columns stretch, part and the turn's."""
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    # Turns without a number come first.
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 60)))
    rows = turns.select("conv_id", stretch.alias("stretch"), "turn", role.alias("role"), text.alias("text"))
    near_end = F.pmod("turn", F.lit(STRETCH)) >= STRETCH - HISTORY_TURNS
    own = F.struct("stretch", F.lit(OWN).alias("part"))
    past = F.struct((F.col("stretch") + 1).alias("stretch"), F.lit(PAST).alias("part"))
    rows_and_past = rows.select("conv_id", F.explode(F.when(near_end, F.array(own, past)).otherwise(F.array(own))).alias("at"),
                                "turn", "role", "text").select("conv_id", "at.*", "turn", "role", "text")

    # A conversation of several stretches sends its first turn to the later ones.
    other = F.col("role") != "system"
    first = F.min(F.struct("turn", other.alias("other"), "role", F.when(~other, F.col("text")).alias("text")))
    leads = (rows.groupBy("conv_id").agg(first.alias("first"), F.collect_set("stretch").alias("stretches"))
             .where(F.size("stretches") > 1)
             .select("conv_id", F.explode(F.array_except("stretches", F.array(F.array_min("stretches")))).alias("stretch"),
                     F.lit(LEAD).alias("part"), "first.turn", "first.role", F.coalesce("first.text", F.lit("")).alias("text")))
    return rows_and_past.union(leads)


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> ByteBpe:
    return ByteBpe(tokenizer_json)


def with_tokens(rows: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add the tokens of each turn, marks included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        for batch in batches:
            tokens = MARKS
            for column in ("role", "text"):
                tokens = tokens + np.concatenate([tokenizer.count_block(b) for b in text_blocks(batch[column])] or [np.empty(0, np.int64)])
            yield batch.append_column("tokens", pa.array(tokens, pa.int64()))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(count, f"{fields}, tokens long")


def write_window(turns: list[tuple[str, str, int]], repeated: int) -> dict:
    """One window's text, and where the new texts of the assistant begin and end in it (code points)."""
    pieces, starts, ends, length = [], [], [], 0
    for k, (role, text, _) in enumerate(turns):
        head = f"{START}{role}{SEPARATOR}"
        if k >= repeated and role == "assistant":
            starts.append(length + len(head))
            ends.append(length + len(head) + len(text))
        pieces += [head, text, END]
        length += len(head) + len(text) + len(END)
    return {"n_repeated": repeated, "n_tokens": sum(t[2] for t in turns), "text": "".join(pieces),
            "loss_starts": starts, "loss_ends": ends}


def stretch_windows(rows: Iterable[tuple], budget: int, history_tokens: int, history_turns: int) -> Iterator[dict]:
    """Windows of one stretch of one conversation, from its turns (part, role, text, tokens) in order."""
    system, system_is_new, is_first = [], False, True
    held, begin, size = [], 0, 0

    def written(last: bool) -> Iterator[dict]:
        nonlocal held, begin, size, system_is_new
        room = budget - sum(t[2] for t in system)
        spans = choose_spans(np.array([t[2] for t in held], np.int64), begin, room, history_tokens, history_turns)
        # The last span may take more turns, unless none are left.
        for past, start, end in spans if last else spans[:-1]:
            repeated = 0 if system_is_new else len(system) + start - past
            yield write_window(system + held[past:end], repeated)
            system_is_new, begin = False, end
        if last and system_is_new:
            yield write_window(system, 0)
        kept = max(0, begin - history_turns)
        held, begin = held[kept:], begin - kept
        size = sum(t[2] for t in held[begin:])

    for part, *turn in rows:
        if part == LEAD:
            is_first, system = False, [tuple(turn)] if turn[0] == "system" else []
        elif part == OWN and is_first and turn[0] == "system":
            is_first, system, system_is_new = False, [tuple(turn)], True
        else:
            held.append(tuple(turn))
            if part == PAST:
                begin += 1
                continue
            is_first = False
            size += turn[2]
            if size > HELD_TOKENS:
                yield from written(last=False)
    yield from written(last=True)


WINDOW_SCHEMA = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("window", pa.int64()), ("n_repeated", pa.int64()),
                           ("n_tokens", pa.int64()), ("text", pa.string()), ("loss_starts", pa.list_(pa.int64())),
                           ("loss_ends", pa.list_(pa.int64()))])


def format_conversations(turns: DataFrame, tokenizer_json: str, budget: int = BUDGET, history_tokens: int = HISTORY_TOKENS,
                         history_turns: int = HISTORY_TURNS) -> DataFrame:
    """Training windows of every conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``: null first and in windows of their own, equal numbers
    with system turns first, then by role and text. A null role or text is
    empty; repeated rows are turns of their own; rows without a conv_id are
    one conversation. Texts are never cut: a turn of more tokens than
    ``budget`` gives a window that exceeds it. An empty table gives no window.

    Columns: ``conv_id``; ``stretch`` and ``window`` (order within the
    conversation); ``n_repeated`` (turns at its start that an earlier window
    has too); ``n_tokens``; ``text``; ``loss_starts`` and ``loss_ends`` (code
    points of ``text`` to learn from).
    """
    if not 0 <= history_turns <= HISTORY_TURNS:
        raise ValueError(f"history_turns must lie between 0 and {HISTORY_TURNS}")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        ready = []
        for (conv, stretch), group in groupby(rows, itemgetter(0, 1)):
            own = (row[2:] for row in group)
            for number, window in enumerate(stretch_windows(own, budget, history_tokens, history_turns)):
                ready.append({"conv_id": conv, "stretch": stretch, "window": number, **window})
                if len(ready) == WINDOWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(ready, WINDOW_SCHEMA)
                    ready = []
        if ready:
            yield pa.RecordBatch.from_pylist(ready, WINDOW_SCHEMA)

    rows = with_tokens(placed_turns(turns), tokenizer_json).repartition("conv_id", "stretch").sortWithinPartitions(
        "conv_id", "stretch", "part", "turn", F.col("role") != "system", "role", "text")
    return rows.select("conv_id", "stretch", "part", "role", "text", "tokens").mapInArrow(
        build, "conv_id long, stretch long, window long, n_repeated long, n_tokens long, text string, "
               "loss_starts array<long>, loss_ends array<long>")


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a window's turns, as they were before formatting."""
    found = []
    for turn in text.split(END)[:-1]:
        role, said = turn.removeprefix(START).split(SEPARATOR)
        found.append((unescape(role), unescape(said)))
    return found


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from them.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of
    each turn, a newline after either), ``loss_chars`` and ``loss_sha256`` (all
    text under the loss mask), ``formatted_chars``, ``n_windows``. A
    conversation's windows stream by in order, so its length is no matter.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        ready = []
        for conv, group in groupby(rows, itemgetter(0)):
            said, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted = n_windows = 0
            for _, repeated, text, starts, ends in group:
                new = read_turns(text)[repeated:]
                said.update("".join(f"{role}\n{own}\n" for role, own in new).encode())
                under_mask = "".join(unescape(text[a:b]) for a, b in zip(starts, ends))
                learned.update(under_mask.encode())
                n_turns, n_windows = n_turns + len(new), n_windows + 1
                loss_chars, formatted = loss_chars + len(under_mask), formatted + len(text)
            ready.append((conv, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), formatted, n_windows))
            if len(ready) == WINDOWS_PER_BATCH:
                yield _digests(ready)
                ready = []
        if ready:
            yield _digests(ready)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "window")
    return ordered.select("conv_id", "n_repeated", "text", "loss_starts", "loss_ends").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
                "n_windows long")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def formatted_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations for the byte-level vocabulary and read every window back."""
    return conversation_digests(format_conversations(turns, read_vocabulary("byte_bpe_50k.json", tokenizer_dir)))
