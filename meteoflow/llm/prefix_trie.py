"""The trie of shared conversation prefixes, with what a prefix cache saves at each node.

Conversations become paths: 20 bytes a turn, a digest and the length of its
text, so that texts never travel. Equal paths are counted once. The paths are
dealt in order, so that each task holds a run of neighbours and cuts it into
shards. A shard writes its trie as balanced parentheses: the closing one of a
node, found over blocks of smallest excess, delimits its subtree; counting the
pairs "()" up to there gives its leaves, and differences of running sums its
members and savings.

Only nodes on a shard's first and last path, its spines, can go on in other
shards. Each shard passes these two paths on with what hangs off them, and they
are the paths of a much smaller trie, treated alike, until one shard holds all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.config import fresh_dir
from meteoflow.llm.corpus import read_corpus
from meteoflow.llm.fingerprints import Sequence

TURN = np.dtype([("a", ">u8"), ("b", ">u8"), ("chars", ">u4")])
#: What a path adds at each of its nodes: conversations, leaves, savings and children outside the shard's own rows.
ADDED = ("n_convs", "n_leaves", "saved_tokens", "n_children")
NONE = np.iinfo(np.int64).max
#: Entries whose smallest excess is kept together.
BLOCK = 16
SHARD_TURNS = 1 << 14
NODE_SCHEMA = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, path binary, added binary"
)


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The position of the closing parenthesis of each opening one.

    It is the first later position whose excess is below the opening one's.
    The search climbs a tree of block minima until a block holds such a
    position, then descends to it, for all nodes at once.
    """
    levels = [excess]
    while len(levels[-1]) > BLOCK:
        lower = levels[-1]
        padded = np.full(-(-len(lower) // BLOCK) * BLOCK, np.iinfo(lower.dtype).max, dtype=lower.dtype)
        padded[: len(lower)] = lower
        levels.append(padded.reshape(-1, BLOCK).min(axis=1))

    below = excess[opens] - 1

    def first(level: int, group: np.ndarray, start: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The first entry from ``start`` in each group that is low enough, or -1."""
        at = group[:, None] * BLOCK + np.arange(BLOCK)
        inside = np.minimum(at, len(levels[level]) - 1)
        hits = (levels[level][inside] <= wanted[:, None]) & (at >= start[:, None]) & (at < len(levels[level]))
        return np.where(hits.any(axis=1), at[np.arange(len(at)), hits.argmax(axis=1)], -1)

    found, height = np.zeros(len(opens), dtype=np.int64), np.zeros(len(opens), dtype=np.int64)
    open_at, start = np.arange(len(opens)), opens + 1
    for level in range(len(levels)):
        at = first(level, start // BLOCK, start, below[open_at])
        found[open_at[at >= 0]], height[open_at[at >= 0]] = at[at >= 0], level
        open_at, start = open_at[at < 0], start[at < 0] // BLOCK + 1
    for level in range(len(levels) - 2, -1, -1):
        lower = np.flatnonzero(height > level)
        found[lower] = first(level, found[lower], found[lower] * BLOCK, below[lower])
    return found


class Shard:
    """The trie of a run of distinct paths in order, as arrays over its nodes in preorder."""

    def __init__(self, paths: list[bytes], added: list[bytes]):
        turns = np.frombuffer(b"".join(paths), dtype=TURN)
        lengths = np.array([len(path) // TURN.itemsize for path in paths])
        ends = np.cumsum(lengths)
        # One step per row and depth, the root included.
        row = np.repeat(np.arange(len(paths)), lengths + 1)
        self.first = np.concatenate([[0], np.cumsum(lengths + 1)])
        depth = np.arange(len(row)) - self.first[row]
        begin = (ends - lengths)[row]
        names = np.stack([Sequence(turns[k].astype(np.uint64)).parts(begin, begin + depth) for k in ("a", "b")], axis=1)

        above = self.first[np.maximum(row - 1, 0)] + depth
        known = (row > 0) & (depth <= lengths[np.maximum(row - 1, 0)])
        known &= (names == names[np.where(known, above, 0)]).all(axis=1)
        by_depth = np.lexsort((row, depth))
        latest = np.maximum.accumulate(np.where(known[by_depth], 0, np.arange(len(row))))
        self.node = np.empty(len(row), dtype=np.int64)
        self.node[by_depth] = (np.cumsum(~known) - 1)[by_depth[latest]]

        new = np.flatnonzero(~known)
        self.depth, self.names = depth[new], names[new]
        self.parent = np.where(self.depth > 0, self.node[new - 1], -1)
        self.chars = np.zeros(len(new), dtype=np.int64)
        inner = self.depth > 0
        self.chars[inner] = turns["chars"][(begin + depth - 1)[new[inner]]]
        given = np.frombuffer(b"".join(added), dtype="<i8").reshape(-1, 1 + len(ADDED))
        self.own = np.zeros((len(new), len(ADDED)), dtype=np.int64)
        np.add.at(self.own, self.node, given[:, 1:])
        self.least = np.full(len(new), NONE)
        np.minimum.at(self.least, self.node, given[:, 0])
        self._sum_subtrees()

    def _sum_subtrees(self) -> None:
        count = len(self.depth)
        opens = 2 * np.arange(count) - self.depth
        steps = np.full(2 * count, -1, dtype=np.int64)
        steps[opens] = 1
        closes = find_close(np.cumsum(steps), opens)
        end = np.arange(count) + (closes - opens + 1) // 2

        def within(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([np.zeros_like(values[:1]), np.cumsum(values, axis=0)])
            return sums[end] - sums[:count]

        convs = within(self.own[:, 0])
        # A pair "()" is a leaf unless children of its node lie in other shards.
        pairs = np.zeros(2 * count, dtype=np.int64)
        pairs[opens] = (steps[opens + 1] < 0) & (self.own[:, 3] == 0)
        rank = np.concatenate([[0], np.cumsum(pairs)])
        leaves = rank[closes] - rank[opens] + within(self.own[:, 1])
        saved = within((convs - 1) * self.chars + self.own[:, 2])
        children = self.own[:, 3] + np.bincount(self.parent[self.parent >= 0], minlength=count)
        self.totals = np.stack([convs, leaves, saved, children], axis=1)
        self.smallest = self.least.copy()
        deepest_first = np.argsort(-self.depth, kind="stable")
        for level in np.split(deepest_first, np.flatnonzero(np.diff(self.depth[deepest_first])) + 1):
            if self.depth[level[0]] > 0:
                np.minimum.at(self.smallest, self.parent[level], self.smallest[level])

    def spines(self) -> tuple[np.ndarray, list[tuple[int, bytes]]]:
        """Which nodes lie on the first or last path, and both rows with all that hangs off these nodes."""
        rows = sorted({0, len(self.first) - 2})
        on_spine = np.zeros(len(self.depth), dtype=bool)
        for row in rows:
            on_spine[self.node[self.first[row] : self.first[row + 1]]] = True
        own, least = self.own.copy(), self.least.copy()
        hanging = np.flatnonzero(~on_spine & (self.parent >= 0))
        hanging = hanging[on_spine[self.parent[hanging]]]
        sums = self.totals[hanging]
        sums[:, 3] = 1
        np.add.at(own, self.parent[hanging], sums)
        np.minimum.at(least, self.parent[hanging], self.smallest[hanging])
        passed = []
        for row in rows:
            nodes = self.node[self.first[row] : self.first[row + 1]]
            passed.append((row, np.column_stack([least[nodes], own[nodes]]).astype("<i8").tobytes()))
            own[nodes], least[nodes] = 0, NONE
        return on_spine, passed


def _binary(rows: np.ndarray) -> pa.Array:
    """A column of 16-byte names."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * 16
    data = np.ascontiguousarray(rows, dtype="<u8").tobytes()
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _fold(shard_turns: int, whole: bool):
    """Cut ordered paths into shards; give their finished nodes and, unless one shard is all, their spines."""
    columns = [field.split()[0] for field in NODE_SCHEMA.split(", ")]

    def finish(paths: list[bytes], added: list[bytes]) -> Iterator[pa.RecordBatch]:
        shard = Shard(paths, added)
        shown = np.ones(len(shard.depth), dtype=bool)
        if not whole:
            on_spine, passed = shard.spines()
            shown = ~on_spine
            nothing = [pa.nulls(len(passed), pa.binary())] * 2 + [pa.nulls(len(passed), pa.int64())] * 6
            rows = [pa.array([paths[row] for row, _ in passed]), pa.array([sums for _, sums in passed])]
            yield pa.RecordBatch.from_arrays([*nothing, *rows], columns)
        at = np.flatnonzero(shown)
        convs, leaves, saved, children = shard.totals[at].T
        parents = _binary(shard.names[np.maximum(shard.parent[at], 0)])
        found = [shard.depth[at], shard.smallest[at], convs, children, leaves, saved]
        found = [pa.array(np.ascontiguousarray(values)) for values in found]
        empty = pa.nulls(len(at), pa.binary())
        yield pa.RecordBatch.from_arrays([_binary(shard.names[at]), parents, *found, empty, empty], columns)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, added, turns = [], [], 0
        for batch in batches:
            for path, sums in zip(batch.column("path").to_pylist(), batch.column("added").to_pylist()):
                if not whole and turns >= shard_turns and len(paths) >= 8:
                    yield from finish(paths, added)
                    paths, added, turns = [], [], 0
                paths.append(path)
                added.append(sums)
                turns += len(path) // TURN.itemsize
        if paths:
            yield from finish(paths, added)

    return fold


def turn_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path): one array of hexadecimal turns per conversation, in order.

    ``turns`` has conv_id, turn, role, text. Turns are ordered by ``turn``, NULL
    first; rows that share it by their content. A NULL role or text counts as empty.
    Rows without a conversation id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.md5(role), text).cast("binary"))
    length = F.lpad(F.hex(F.length(text)), 8, "0")
    steps = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct("turn", F.concat(digest, length).alias("step")).alias("step")
    )
    return steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step"))["step"].alias("path"))


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """(path, added, node, ends_sha256): each path once, with the number and smallest id of its conversations.

    ``ends_sha256`` digests their ids in ascending order. They are read in that
    order, so a path of any frequency takes no memory.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(rows: list[tuple]) -> pa.RecordBatch:
            found, added = [], []
            for path, convs, least, digest in rows:
                sums = np.zeros((len(path) // TURN.itemsize + 1, 1 + len(ADDED)), dtype="<i8")
                sums[:, 0] = NONE
                sums[-1, :2] = least, convs
                found.append(_name(path))
                added.append(sums.tobytes())
            columns = [pa.array([row[0] for row in rows], pa.binary()), pa.array(added, pa.binary())]
            columns += [pa.array(found, pa.binary()), pa.array([row[3].hexdigest() for row in rows], pa.string())]
            return pa.RecordBatch.from_arrays(columns, ["path", "added", "node", "ends_sha256"])

        path, convs, least, digest = None, 0, 0, None
        for batch in batches:
            done = []
            for following, conv in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
                if following != path:
                    if path is not None:
                        done.append((path, convs, least, digest))
                    path, convs, least, digest = following, 1, conv, hashlib.sha256(b"%d" % conv)
                else:
                    convs += 1
                    digest.update(b",%d" % conv)
            if done:
                yield closed(done)
        if path is not None:
            yield closed([(path, convs, least, digest)])

    dealt = paths.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    return dealt.mapInArrow(gather, "path binary, added binary, node binary, ends_sha256 string")


def _name(path: bytes) -> bytes:
    turns = np.frombuffer(path, dtype=TURN)
    ends = np.array([0]), np.array([len(turns)])
    return np.concatenate([Sequence(turns[k].astype(np.uint64)).parts(*ends) for k in ("a", "b")]).tobytes()


def prefix_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of ``paths`` (conv_id, path as an array of turns).

    conv_id is the smallest member and n_convs their number; saved_tokens are
    the characters that all members but one need not process again, summed over
    the subtree. No conversations give no nodes.
    """
    spark = paths.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "prefix-trie")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    packed = paths.select("conv_id", F.unhex(F.array_join("path", "")).alias("path"))
    distinct = stored(_distinct_paths(packed))
    ends = distinct.select("node", "ends_sha256")
    left, nodes = distinct.select("path", "added"), None
    whole = False
    most_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while not whole:
        size = left.agg(F.count("*").alias("paths"), F.sum(F.octet_length("path") / TURN.itemsize + 1).alias("turns"))
        size = size.first()
        # Sixteen paths a task at least, so that every pass leaves far fewer than it got.
        whole = size.paths <= 64 or size.turns <= shard_turns
        parts = min(most_parts, size.paths // 16 + 1)
        ordered = left.coalesce(1) if whole else left.repartitionByRange(parts, "path")
        folded = stored(ordered.sortWithinPartitions("path").mapInArrow(_fold(shard_turns, whole), NODE_SCHEMA))
        finished = folded.where("node IS NOT NULL").drop("path", "added")
        nodes = finished if nodes is None else nodes.unionByName(finished)
        left = folded.where("node IS NULL").select("path", "added")

    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    inner = nodes.where("depth > 0").join(parents, "parent")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (
        inner.unionByName(root)
        .join(ends, "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def with_shared_openings(paths: DataFrame, every: int = 100, most: int = 5) -> DataFrame:
    """Conversations that begin like the first one of their hundred.

    Conversation c opens with the first h turns of c - c % ``every`` (all if it
    has fewer, none if it is absent) and goes on with its own turns after its
    first h, where h is crc32(c) modulo ``most`` + 1.
    """
    base = F.col("conv_id") - F.col("conv_id") % every
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    openings = paths.where(F.col("conv_id") % every == 0).select(
        F.col("conv_id").alias("base"), F.slice("path", 1, most).alias("opening")
    )
    own = paths.select("conv_id", base.alias("base"), taken.alias("taken"), "path").join(openings, "base", "left")
    opening = F.slice(F.coalesce("opening", F.array().cast("array<string>")), F.lit(1), F.col("taken"))
    rest = F.expr("slice(path, taken + 1, greatest(size(path) - taken, 0))")
    return own.select("conv_id", F.concat(opening, rest).alias("path"))


def shared_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of a folder's conversations, rebuilt so that openings are shared."""
    return prefix_nodes(with_shared_openings(turn_paths(read_corpus(spark, folder, "conversations"))))
