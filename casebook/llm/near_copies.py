"""Near-duplicate documents by SimHash, found with vantage-point trees.

A document's fingerprint has 64 bits, each the majority vote of its shingles' hashes.
Two documents are linked when their fingerprints differ in at most ``max_bits`` bits.

All linked pairs are found exactly.  A vantage-point tree splits the fingerprints again
and again by their Hamming distance from a chosen fingerprint; by the triangle
inequality, a neighbour can only lie in the branches that a ball around the fingerprint
touches.  Each leaf is a shard: a fingerprint lives in one and is also sent to those
whose border its ball crosses.

Two fingerprints within ``max_bits`` of each other are within half of that on the left
or on the right 32 bits.  There is one tree for either half, so the balls are small and
few borders are crossed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.groups import connected_groups, square_tiles
from casebook.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Distinct fingerprints that a shard should hold, and the most levels of a tree.  A tree
# is built from SAMPLE_PER_LEAF fingerprints a leaf, so at most 2^16 * 8 reach the driver.
LEAF_ROWS = 2000
MAX_DEPTH = 16
SAMPLE_PER_LEAF = 8
# Shards with more rows than this are compared as several tiles.
TILE_ROWS = 30_000
HALVES = (0xFFFFFFFF, 0xFFFFFFFF << 32)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of one text, as an unsigned number.

    Words are split at ASCII white space after lower-casing A-Z.  Repeated shingles count
    each time; a text shorter than a shingle is one shingle; without words it is zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), 65_536):
        part = slice(at, at + 65_536)
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[part], ends[part])], np.dtype("<u8"))
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        for few in range(0, len(bits), 255):  # sums of up to 255 bits fit a byte
            votes += bits[few:few + 255].sum(0, dtype=np.uint8)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a signed ``long`` with the same 64 bits."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of_batch(text)


class VantageTree:
    """A complete binary tree over the bits of ``mask``; nodes are numbered from 1, the
    children of ``n`` are ``2n`` (within the radius) and ``2n + 1`` (beyond it)."""

    def __init__(self, sample: np.ndarray, depth: int, mask: int, reach: int):
        self.depth, self.mask, self.reach = depth, np.uint64(mask), reach
        self.points = np.zeros(1 << depth, np.uint64)
        self.radii = np.full(1 << depth, 64, np.int16)
        members = {1: sample}
        for node in range(1, 1 << depth):
            own = members.pop(node, sample[:0])
            if len(own):
                point, radius = self._choose(own)
                self.points[node], self.radii[node] = point, radius
                inside = self._distance(own, point) <= radius
                members[2 * node], members[2 * node + 1] = own[inside], own[~inside]

    def _distance(self, values: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.bitwise_count((values ^ points) & self.mask).astype(np.int16)

    def _choose(self, own: np.ndarray) -> tuple[np.uint64, int]:
        """Of a few candidates, the point whose median circle sends the fewest rows both ways
        while it splits them evenly."""
        best = None
        for point in own[:: max(1, len(own) // 8)][:8]:
            d = self._distance(own, point)
            for radius in {int(np.median(d)), int(np.median(d)) - 1}:
                inner, outer = np.mean(d <= radius + self.reach), np.mean(d > radius - self.reach)
                cost = max(inner, outer) + 0.5 * (inner + outer)
                if best is None or cost < best[0]:
                    best = (cost, point, radius)
        return best[1], best[2]

    def shards(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the value, shard, and whether the value lives there, for each shard that
        the ball of ``reach`` bits around a value touches."""
        index, node, home = np.arange(len(values)), np.ones(len(values), np.int64), np.ones(len(values), bool)
        for _ in range(self.depth):
            d, radius = self._distance(values[index], self.points[node]), self.radii[node]
            inside, into, out = d <= radius, d - self.reach <= radius, d + self.reach > radius
            index = np.concatenate((index[into], index[out]))
            home = np.concatenate(((home & inside)[into], (home & ~inside)[out]))
            node = np.concatenate((2 * node[into], 2 * node[out] + 1))
        return index, node, home


def _links_within(homes: np.ndarray, visitors: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect everything that the pairs of a home and a visitor within
    ``max_bits`` connect; within a dense shard far fewer than there are pairs."""
    group, left, right = np.arange(len(visitors)), [], []
    step = max(1, 2_000_000 // max(1, len(visitors)))
    for at in range(0, len(homes), step):
        near = np.bitwise_count(homes[at:at + step, None] ^ visitors[None, :]) <= max_bits
        for row in np.flatnonzero(near.sum(1) > 1 if len(near) else []):
            own, hits = homes[at + row], np.flatnonzero(near[row])
            groups, first = np.unique(group[hits], return_index=True)
            if len(groups) > 1:
                left += [int(own)] * len(groups)
                right += visitors[hits[first]].tolist()
                group[np.isin(group, groups)] = groups[0]
            elif own not in visitors[hits]:
                left.append(int(own))
                right.append(int(visitors[hits[0]]))
        for row in np.flatnonzero(near.sum(1) == 1):
            if (other := visitors[near[row]][0]) != homes[at + row]:
                left.append(int(homes[at + row]))
                right.append(int(other))
    return left, right


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct ``long`` fingerprints (column ``fingerprint``).

    The links connect the same fingerprints as all pairs within ``max_bits`` would, but a
    shard writes no more than a few per fingerprint.
    """
    reach = max_bits // 2
    rows = distinct.count()
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, rows) / LEAF_ROWS))))
    sample = [r[0] for r in distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_PER_LEAF << depth).collect()]
    sample = np.array(sample, np.int64).view(np.uint64)
    trees = [VantageTree(sample, depth, half, reach) for half in HALVES]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            for number, tree in enumerate(trees):
                for at in range(0, len(values), 20_000):
                    part = values[at:at + 20_000]
                    index, node, home = tree.shards(part.view(np.uint64))
                    yield pd.DataFrame({"shard": node * len(HALVES) + number, "fingerprint": part[index], "home": home})

    visits = stored(distinct.select("fingerprint").mapInPandas(route, "shard long, fingerprint long, home boolean"), "shards")
    def link(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        left, right = _links_within(values[shard["is_home"].to_numpy(bool)], values[shard["is_visitor"].to_numpy(bool)], max_bits)
        return pd.DataFrame({"a": np.array(left, np.uint64).view(np.int64), "b": np.array(right, np.uint64).view(np.int64)})

    return square_tiles(visits, "shard", "fingerprint", TILE_ROWS).groupBy("shard", "tile").applyInPandas(link, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, fingerprint`` (``long``), ``root`` and ``component_id`` of every document.

    ``root`` tells groups apart even where texts that share an id give them the same name.
    """
    own = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                             fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_groups(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    member = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(names, "root").select("fingerprint", "root", "component_id")
    return own.join(named, "fingerprint").select("doc_id", "fingerprint", "root", "component_id")


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 lower-case hex digits; ``component_id`` is the smallest
    ``doc_id`` that links reach, the document's own included.  Texts that are NULL, empty
    or without words have fingerprint zero and are linked like any others.  Rows without a
    ``doc_id`` get a result too and connect others, but never name a group; a repeated row
    gives a repeated result.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies of others: of each group the one with the smallest
    ``doc_id`` stays, once.  Different texts that share an id are told apart.  Rows without a
    ``doc_id`` are kept as they are."""
    groups = _grouped(docs, shingle_words, max_bits)
    surplus = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    shared = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
    alone = docs.join(shared, "doc_id", "left_anti").join(surplus, "doc_id", "left_anti").select(docs.columns)
    # Where rows share an id, it doesn't tell which of them to keep, but id and fingerprint do.
    firsts = groups.where("doc_id = component_id").join(shared, "doc_id", "left_semi").select("doc_id", "fingerprint", "root").distinct()
    rows = docs.join(shared, "doc_id", "left_semi").select(
        F.struct(*docs.columns).alias("document"), "doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint"))
    kept = (rows.join(firsts, ["doc_id", "fingerprint"]).groupBy("root")
            .agg(F.min_by("document", F.coalesce("document.text", F.lit(""))).alias("document")))
    return alone.union(kept.select("document.*"))


def near_copy_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every document: three-word shingles, at most three differing bits."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
