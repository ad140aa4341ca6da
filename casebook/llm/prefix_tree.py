"""Conversations that begin alike, as one tree.

A node stands for a sequence of turns with which conversations begin, the root for the empty one.
Training or serving can process a node's last turn once for all conversations below it; the tree
tells how much that saves, and where.

A sequence is known by a digest: its turns' hashes, each made with its place, combined by
exclusive or.  So digests need no walk along a conversation, and one that holds a large part of
all turns is worked through in blocks, by many tasks.  A node belongs to its smallest conversation,
and what its subtree holds is summed in shards of whole paths: each shard gives its digests the
slots of a minimal perfect hash, keeps counts and parents' slots in flat arrays, and adds them up
from the deepest nodes to the root.  Since every node has one owner, the shards' sums add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.storage import stored
from casebook.llm.words import mixed

# Turns of a conversation that one task works on together.
BLOCK = 1024
# Rows of a shard: what one task holds in memory.
SHARD_ROWS = 400_000
# Conversation ids that are joined to one text before they are hashed, as a power of two.
IDS_BITS = 10


def _running(rows: DataFrame, block: Column, order: list[Column], fold: Callable, join: Callable, values: dict[str, Column]) -> DataFrame:
    """Running ``values`` along each conversation, folded within blocks and then over blocks."""
    rows = rows.withColumns({"block": block, **values})
    here = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    past = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("conv_id", "block").agg(*(fold(v).alias(v) for v in values))
              .select("conv_id", "block", *(F.coalesce(fold(v).over(past), F.lit(0)).alias(f"{v}_before") for v in values)))
    # Both have a row for each block, so no row is lost.
    return (rows.withColumns({v: fold(v).over(here) for v in values}).join(before, ["conv_id", "block"])
            .withColumns({v: join(F.col(v), F.col(f"{v}_before")) for v in values})
            .drop("block", *(f"{v}_before" for v in values)))


def turn_marks(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in order: ``conv_id, place`` (from 1), two hashes of role
    and text, ``x`` and ``y``, and ``size``, the text's UTF-8 bytes.

    ``conversations`` has ``conv_id, turn, role, text``.  Turns are ordered by ``turn``, NULL
    first, then by role and text, so repeated rows are turns of their own.  A NULL role or text
    is empty.  Rows without ``conv_id`` belong to no conversation and are left out.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-2**62))
    numbered = _running(rows, block, [F.asc_nulls_first("turn"), F.col("role"), F.col("text")], F.sum,
                        lambda a, b: a + b, {"place": F.lit(1)})
    return numbered.select("conv_id", "place", F.xxhash64(F.lit(1), "role", "text").alias("x"),
                           F.xxhash64(F.lit(2), "text", "role").alias("y"), F.octet_length("text").cast("long").alias("size"))


class Slots:
    """A minimal perfect hash: n distinct digests get the numbers from 0 to n - 1.

    On each level the remaining digests are thrown at half as many places again; those alone on
    theirs keep it, the others go on to the next level.  ``x`` and ``y`` hold the digest of each
    slot, so one that was never added is recognised.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.x, self.y = np.empty_like(x), np.empty_like(y)
        taken = 0
        while len(x):
            place = self._place(x, y, len(self.levels), len(x) + len(x) // 2 + 1)
            alone = np.bincount(place, minlength=len(x) + len(x) // 2 + 1) == 1
            slots = np.where(alone, np.cumsum(alone) + taken - 1, -1)
            self.levels.append(slots)
            taken += int(alone.sum())
            settled = alone[place]
            at = slots[place[settled]]
            self.x[at], self.y[at] = x[settled], y[settled]
            x, y = x[~settled], y[~settled]

    @staticmethod
    def _place(x: np.ndarray, y: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(x ^ mixed(y + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for unknown ones."""
        found = np.full(len(x), -1, np.int64)
        rest = np.arange(len(x))
        for level, slots in enumerate(self.levels):
            at = slots[self._place(x[rest], y[rest], level, len(slots))]
            found[rest[at >= 0]] = at[at >= 0]
            rest = rest[at < 0]
        known = found >= 0
        known[known] = (self.x[found[known]] == x[known]) & (self.y[found[known]] == y[known])
        return np.where(known, found, -1)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """Sums over the subtree of each node of a shard.  A node may have several rows."""
    x, y, above_x, above_y = (shard[c].to_numpy().view(np.uint64) for c in ("x", "y", "above_x", "above_y"))
    order = np.lexsort((y, x))
    new = np.append(True, (x[order][1:] != x[order][:-1]) | (y[order][1:] != y[order][:-1]))
    first = order[new]
    slots = Slots(x[first], y[first])
    at = slots.of(x, y)
    leaves, saved, depth = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    np.add.at(leaves, at, shard["leaves"].to_numpy())
    np.add.at(saved, at, shard["saved"].to_numpy())
    depth[at] = shard["depth"].to_numpy()
    parent = np.full(len(first), -1, np.int64)
    parent[at[first]] = slots.of(above_x[first], above_y[first])
    # The first node of a later stretch hands its sums on as a carried row, not to its parent.
    parent[(depth == 0) | (depth > 1) & ((depth - 1) % BLOCK == 0)] = -1
    levels = np.argsort(-depth, kind="stable")
    for level in np.split(levels, np.flatnonzero(np.diff(depth[levels])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return pa.table({"x": slots.x.view(np.int64), "y": slots.y.view(np.int64), "leaves": leaves, "saved": saved})


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the ids of each node, whose parts come one after the other."""
    now, digest = None, None
    for batch in batches:
        done = []
        for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
            if (x, y) == now:
                digest.update(b",")
            else:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
        yield _hashed(done)
    if now:
        yield _hashed([(*now, digest.hexdigest())])


def _hashed(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, text = zip(*rows) if rows else ((),) * 3
    return pa.record_batch([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(text, pa.string())], ["x", "y", "ends_sha256"])


def _segment(depth: str) -> Column:
    """Which stretch of a path a node lies in.  The root lies in the first."""
    return F.floor(F.greatest(F.col(depth) - 1, F.lit(0)) / BLOCK)


def prefix_tree(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each sequence of turns with which conversations begin.

    ``turns`` is as ``turn_marks`` returns it, and ``members`` has the ``conv_id`` of every
    conversation, those without turns too; both must be cheap to read several times.  Returns

    * ``conv_id`` (smallest conversation that begins so) and ``depth`` (number of turns), which
      name the node, and ``parent_conv_id`` (NULL for the root);
    * ``n_convs``: conversations that begin so; ``n_children``: nodes one turn longer;
    * ``n_leaves``: nodes of the subtree without children, the node itself included;
    * ``saved_tokens``: bytes of text that repeat in the subtree, as each node's last text is
      needed once instead of once for each of its conversations;
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here, in ascending order
      and joined by commas.

    Without conversations there is no tree and no row.
    """
    marked = turns.withColumns({"own_x": F.xxhash64("x", "y", "place"), "own_y": F.xxhash64("y", "place", "x")})
    paths = _running(marked.select("conv_id", F.col("place").alias("depth"), "own_x", "own_y", "size"),
                     _segment("depth"), [F.col("depth")], F.bit_xor, lambda a, b: a.bitwiseXOR(b),
                     {"x": F.col("own_x"), "y": F.col("own_y")})
    root = F.lit(0).cast("long")
    paths = stored(
        paths.select("conv_id", "depth", "size", "x", "y", F.col("x").bitwiseXOR(F.col("own_x")).alias("above_x"),
                     F.col("y").bitwiseXOR(F.col("own_y")).alias("above_y"))
        .union(members.where("conv_id IS NOT NULL").distinct().select("conv_id", *[root] * 6)), "conversation-paths")

    nodes = paths.groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"), F.min("size").alias("size"),
        F.min("above_x").alias("above_x"), F.min("above_y").alias("above_y"))
    children = nodes.where("depth > 0").groupBy(F.col("above_x").alias("x"), F.col("above_y").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["x", "y"], "left").fillna(0, ["n_children"])
                   .withColumns({"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")}),
                   "conversation-nodes")

    # What a conversation owns below a stretch of its path also counts for the stretch's last node.
    columns = ["conv_id", "depth", "x", "y", "above_x", "above_y", "leaves", "saved"]
    none = [F.lit(0).cast("long").alias(c) for c in ("leaves", "saved")]
    ends = paths.where((F.col("depth") > 0) & (F.col("depth") % BLOCK == 0)).select(*columns[:6], *none, F.lit(True).alias("end"))
    below = nodes.where(_segment("depth") > 0).select(*columns, F.lit(False).alias("end"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth"), F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    carried = (ends.union(below).withColumns({c: F.sum(c).over(deeper) for c in ("leaves", "saved")}).where("end").select(*columns))
    rows = paths.select(*columns[:6], *none).union(nodes.select(*columns)).union(carried)
    shards = max(1, -(-2 * paths.count() // SHARD_ROWS))
    sums = (rows.withColumn("shard", F.pmod(F.xxhash64("conv_id", _segment("depth")), F.lit(shards))).groupBy("shard")
            .applyInArrow(_subtree_sums, "x long, y long, leaves long, saved long")
            .groupBy("x", "y").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "x", "y")).alias("last"))
    ids = (last.groupBy("last.x", "last.y", F.shiftright("conv_id", IDS_BITS).alias("part"))
           .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    hashed = (ids.repartition("x", "y").sortWithinPartitions("x", "y", "part")
              .mapInArrow(_hash_ids, "x long, y long, ends_sha256 string"))

    parents = nodes.select(F.col("x").alias("above_x"), F.col("y").alias("above_y"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, ["x", "y"]).join(hashed, ["x", "y"], "left").join(parents, ["above_x", "above_y"], "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The tree of ``conversations`` (``conv_id, turn, role, text``), see ``prefix_tree``."""
    turns = stored(turn_marks(conversations), "turn-marks")
    return prefix_tree(turns, turns.select("conv_id"))


def conversation_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of the table ``conversations``."""
    return conversation_tree(spark.read.parquet(f"{folder}/conversations.parquet"))
