"""The trie of conversations: which begin alike, how far, and what sharing saves.

A node is a distinct sequence of first turns. Each turn is reduced to a hash,
and each prefix of a conversation to a 16-byte key, so texts are read once and
never shuffled. The distinct conversations are sorted by their keys; then the
members of a node are neighbours. In a block of neighbours, a sparse table
holds the least number of turns that neighbours share (LCP) over every
stretch of 2^k places. Each prefix searches it to the left and to the right,
by halving steps, for how far that number stays at least its own depth.

What a node needs from its subtree is a difference of running sums over its
members. A node that reaches over the edge of a block has a part in each of
its blocks, and only these parts are shuffled and added up. So a first turn
that a third of all conversations share is spread over many tasks.

A conversation's turns meet in one row, of some 50 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .words import frame, mix

KEY_BYTES = 16
NO_MEMBER = hashlib.sha256(b"").hexdigest()
_PLACE_STEP = np.uint64(0x9E3779B97F4A7C15)


def _flat(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Lengths of a column's lists, and all their values end to end."""
    return column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), column.flatten()


def _keys(values: pa.Array) -> np.ndarray:
    """16-byte values as rows of two numbers."""
    if not len(values):
        return np.empty((0, 2), np.uint64)
    return np.frombuffer(b"".join(values.to_pylist()), np.uint64).reshape(-1, 2)


def _binary(keys: np.ndarray) -> pa.Array:
    data = pa.py_buffer(np.ascontiguousarray(keys).tobytes())
    return pa.Array.from_buffers(pa.binary(KEY_BYTES), len(keys), [None, data]).cast(pa.binary())


def conversation_paths(turns: DataFrame, also: DataFrame | None) -> DataFrame:
    """Per conversation the key of each of its prefixes (``path``), their last one (``end``), and each turn's length."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turn = F.struct("turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
                    F.char_length(said[1]).cast("long").alias("chars"))
    rows = turns.select("conv_id", turn.alias("said"))
    if also is not None:
        rows = rows.union(also.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType)))
    whole = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    lists = whole.select("conv_id", *[F.col(f"turns.{c}").alias(c) for c in ("a", "b", "chars")])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a = _flat(batch["a"])
            begins = np.cumsum(sizes) - sizes
            place = (np.arange(len(a)) - np.repeat(begins, sizes)).astype(np.uint64) * _PLACE_STEP
            keys = np.zeros((len(a) + 1, 2), np.uint64)
            for side, hashes in enumerate((a, batch["b"].flatten())):
                np.cumsum(mix(mix(hashes.to_numpy().view(np.uint64)) + place), out=keys[1:, side])
            # Sums from a conversation's own first turn on; the place keeps the order of turns in them.
            own = keys[1:] - np.repeat(keys[begins], sizes, axis=0)
            ends = np.zeros((len(sizes), 2), np.uint64)
            ends[sizes > 0] = own[(begins + sizes - 1)[sizes > 0]]
            cuts = pa.array(np.append(begins, len(a)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], _binary(ends), pa.ListArray.from_arrays(cuts, _binary(own)), batch["chars"]],
                ["conv_id", "end", "path", "chars"])

    return materialize(lists.mapInArrow(chain, "conv_id long, end binary, path array<binary>, chars array<long>"))


def members_by_end(paths: DataFrame) -> DataFrame:
    """Per distinct conversation its number, the smallest conv_id, and a digest of all of them in order.

    The ids are digested while they stream by in order, so any number of equal
    conversations fits.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, first, count, sha = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            ends, ids = batch["end"].to_pylist(), batch["conv_id"].to_pylist()
            cuts = [k for k in range(len(ids)) if k == 0 or ends[k] != ends[k - 1]] + [len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                if ends[a] != end:
                    if end is not None:
                        done.append((end, first, count, sha.hexdigest()))
                    end, first, count, sha = ends[a], ids[a], 0, hashlib.sha256()
                sha.update(("," * (count > 0) + ",".join(map(str, ids[a:b]))).encode())
                count += b - a
            if done:
                yield _members(done)
        if end is not None:
            yield _members([(end, first, count, sha.hexdigest())])

    ordered = paths.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    return ordered.mapInArrow(digest, "end binary, conv_id long, convs long, ends_sha256 string")


def _members(rows: list[tuple]) -> pa.RecordBatch:
    return frame(**dict(zip(("end", "conv_id", "convs", "ends_sha256"), zip(*rows))))


class RangeMinimum:
    """Least value of any stretch of an array, from stretches of 2^k places."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Least value from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return found

    def reach(self, place: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
        """How far from ``place`` on (step 1) or back (step -1) all values are at least ``depth``."""
        place = place.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            first = place if step > 0 else place - (1 << k) + 1
            inside = (first >= 0) & (first < len(level))
            on = inside & (level[np.clip(first, 0, len(level) - 1)] >= depth)
            place[on] += step * (1 << k)
        return place


def _shared(path: np.ndarray, other: np.ndarray) -> int:
    """Turns that two conversations have in common at their start."""
    n = min(len(path), len(other))
    return int((path[:n] == other[:n]).all(axis=1).sum())


def block_nodes(batch: pa.RecordBatch, shared: int, extends: bool) -> pa.RecordBatch:
    """The nodes of a block of sorted distinct conversations, or their parts in this block.

    ``shared`` counts the first conversation's turns in common with the one
    before the block (-1: none before), and ``extends`` tells whether it begins with
    all of that one.
    """
    sizes, values = _flat(batch["path"])
    keys, n = _keys(values), len(sizes)
    begins = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(n), sizes)
    depth = np.arange(len(keys)) - begins[row] + 1
    # Prefix keys are equal exactly where the prefixes are, so counting equal ones gives the LCP.
    with_previous = np.flatnonzero((row > 0) & (depth <= sizes[row - 1]))
    equal = (keys[with_previous] == keys[begins[row[with_previous] - 1] + depth[with_previous] - 1]).all(axis=1)
    lcp = np.bincount(row[with_previous[equal]], minlength=n)
    lcp[0] = shared
    prolongs = np.append(extends, lcp[1:] == sizes[:-1])

    # Running sums of text lengths inside each conversation, and what each adds to the trie.
    chars = batch["chars"].flatten().to_numpy().astype(np.int64)
    running = np.concatenate(([0], np.cumsum(chars)))

    def before(conversation: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return running[begins[conversation] + turns] - running[begins[conversation]]

    every = np.arange(n)
    total = before(every, sizes)
    convs = batch["convs"].to_numpy().astype(np.int64)
    sums = {name: np.concatenate(([0], np.cumsum(x))) for name, x in (
        ("convs", convs), ("chars", convs * total), ("new", total - before(every, np.maximum(lcp, 0))), ("leaves", 1 - prolongs))}

    # Candidates: every prefix of every conversation, the empty one included.
    place = np.repeat(every, sizes + 1)
    at = np.arange(len(place)) - np.repeat(begins + every, sizes + 1)
    table = RangeMinimum(lcp)
    # lcp[q] belongs between q - 1 and q: members end before the first q > place with too few
    # turns in common, and begin at the last q <= place with too few.
    last = table.reach(place + 1, at, 1) - 1
    first = np.maximum(table.reach(place, at, -1), 0)
    smallest = RangeMinimum(batch["conv_id"].to_numpy().astype(np.int64)).least(first, last)
    goes_on = at <= shared  # where first is 0: the node has members before this block
    is_open = ((first == 0) & goes_on) | (last == n - 1)

    own = np.flatnonzero(first == place)
    node, end, d = first[own], last[own], at[own]
    resumed = (node == 0) & goes_on[own]

    def within(name: str) -> np.ndarray:
        return sums[name][end + 1] - sums[name][node + 1]

    members = sums["convs"][end + 1] - sums["convs"][node]
    earlier = before(node, np.maximum(d - 1, 0))
    said = sums["chars"][end + 1] - sums["chars"][node] - members * earlier
    distinct = within("new") + np.where(resumed, (sums["new"][1:] - sums["new"][:-1])[node], total[node] - earlier)
    leaves = within("leaves") + np.where(resumed, 1 - prolongs[node], 1)
    # A child begins wherever a member shares exactly d turns with the one before it.
    forks = np.sort(lcp * (n + 1) + every)
    children = np.searchsorted(forks, d * (n + 1) + end, "right") - np.searchsorted(forks, d * (n + 1) + node, "right") \
        + np.where(resumed, lcp[node] == d, sizes[node] > d)

    key = np.zeros((len(place), 2), np.uint64)
    key[at > 0] = keys
    parent = own - 1
    known = (d > 0) & ~is_open[parent]
    ends_here = sizes[node] == d
    return pa.RecordBatch.from_arrays([
        _binary(key[own]), pa.array(_binary(key[parent]).to_pylist(), mask=d == 0, type=pa.binary()), pa.array(d),
        pa.array(smallest[own]), pa.array(smallest[parent], mask=~known), pa.array(members), pa.array(children),
        pa.array(leaves), pa.array(said - distinct),
        pa.array(batch["ends_sha256"].take(pa.array(node)).to_pylist(), mask=~ends_here, type=pa.string()),
        pa.array(is_open[own])], NODE_FIELDS)


NODE_SCHEMA = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
               "n_leaves long, saved_tokens long, ends_sha256 string, is_open boolean")
NODE_FIELDS = [field.split()[0] for field in NODE_SCHEMA.split(", ")]


def _seams(ordered: DataFrame) -> dict[int, tuple[int, bool]]:
    """How each partition's first conversation continues the one before it: turns shared, and whether it has all of it.

    Two paths come from each partition.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = first or batch["path"][0].as_py() or []
                last = batch["path"][batch.num_rows - 1].as_py()
        if last is not None:
            yield frame(part=[TaskContext.get().partitionId()], first=pa.array([first], pa.list_(pa.binary())),
                        last=pa.array([last], pa.list_(pa.binary())))

    seams, previous = {}, None
    for row in sorted(ordered.select("path").mapInArrow(edges, "part long, first array<binary>, last array<binary>").collect()):
        shared = -1 if previous is None else sum(a == b for a, b in zip(row.first, previous))
        seams[row.part] = shared, previous is not None and shared == len(previous)
        previous = row.last
    return seams


def prefix_nodes(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn`` (null first; equal numbers in a fixed order), a null
    role or text is empty, and repeated rows are turns of their own. Rows
    without a conv_id belong to no conversation. ``also`` lists conversations
    (``conv_id``) that count even if they have no turns. Without any
    conversation there is no node.

    Columns: ``conv_id`` (smallest member), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in the subtree), ``saved_tokens`` (code points of text
    that members share, over the subtree), ``ends_sha256`` (of the ids of the
    conversations that end here, in order, joined by commas), ``node`` (key).
    """
    paths = conversation_paths(turns, also)
    distinct = paths.select("end", "path", "chars").dropDuplicates(["end"]).join(members_by_end(paths), "end")
    ordered = materialize(distinct.drop("end").repartitionByRange("path").sortWithinPartitions("path"))
    seams = _seams(ordered)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, extends = seams.get(TaskContext.get().partitionId(), (-1, False))
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is not None:
                shared = _shared(_keys(batch["path"][0].values), last)
                extends = shared == len(last)
            yield block_nodes(batch, shared, extends)
            last = _keys(batch["path"][batch.num_rows - 1].values)

    parts = materialize(ordered.mapInArrow(nodes, NODE_SCHEMA))
    whole = parts.where("is_open").groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.lit(True).alias("is_open"))
    found = parts.where("not is_open").union(whole.select(NODE_FIELDS))
    # Only children of nodes that lie in several blocks still lack their parent's member.
    lacking = found.where("depth > 0 and parent_conv_id is null").drop("parent_conv_id")
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return found.where("depth = 0 or parent_conv_id is not null").unionByName(lacking.join(parents, "parent")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBER)).alias("ends_sha256"), "node")
