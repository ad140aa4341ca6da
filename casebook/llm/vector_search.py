"""Nearest neighbours by inner product over balanced posting lists.

A bounded sample of the vectors is halved again and again into lists of equal size, whose
centroids index the whole table.  Every vector goes to the list of its nearest centroid and
to others that are almost as near, so neighbours across a border still meet.  A query visits
the lists that are not much farther than the nearest.  How much is measured for each table:
some of the queries are compared with all vectors, and the reach grows until they find
nearly all of their true neighbours.  Within a list scores are exact.  The nearest lists are searched
first; the others pass on only what is as near as the last neighbour found there.

Inner products are turned into distances by one more component that gives all stored
vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.storage import stored

NEIGHBOURS = 20
# The centroids are fitted on at most this many vectors, those with the smallest id hashes.
SAMPLE = 50_000
# Lists hold so many vectors.  Beyond so many lists both their number and their length grow, each with the
# square root of the table.
LIST_ROWS, SHORT_LISTS = 500, 500
MAX_LISTS = 4096
# A vector is copied to lists within this ratio of its nearest.
COPY_RATIO, MOST_COPIES = 1.05, 4
# A query visits lists within this ratio of its nearest at least, and within the ratio at which
# so many queries find this part of their true neighbours.
VISIT_RATIO = 1.08
MEASURED_QUERIES, RECALL = 300, 0.98
# So many lists are searched first.
FIRST_LISTS = 2
# One task compares at most about so many vectors of a list with so many queries at once: longer lists,
# as of equal vectors, and lists that more queries visit are searched in parts.
PART_ROWS, PART_QUERIES = 20_000, 10_000
# Scores that are computed at once.
SCORES = 2_000_000


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the vectors that can be compared: finite, not all zero, without
    NULLs, and of the most common length.  A repeated ``vec_id`` counts once."""
    rows = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0)).dropDuplicates(["vec_id"])


class CentroidIndex:
    """Centroids of balanced lists."""

    def __init__(self, sample: np.ndarray, lists: int, longest: float):
        self.longest = longest
        points, groups = self.lifted(sample), [np.arange(len(sample))]
        while len(groups) < lists:
            groups.sort(key=len)
            own = groups.pop()
            order = np.argsort(points[own] @ self._axis(points[own]), kind="stable")
            groups += [own[order[: len(own) // 2]], own[order[len(own) // 2:]]]
        self.centroids = np.array([points[g].mean(0) for g in groups])

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0)
        return np.column_stack((vectors, np.sqrt(rest)))

    @staticmethod
    def _axis(points: np.ndarray) -> np.ndarray:
        """Direction of the largest spread, by power iteration."""
        centred = points - points.mean(0)
        axis = centred[np.argmax((centred ** 2).sum(1))]
        for _ in range(8):
            axis = centred.T @ (centred @ axis)
            axis = axis / (np.linalg.norm(axis) or 1)
        return axis

    def _distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points ** 2).sum(1)[:, None] + (self.centroids ** 2).sum(1) - 2 * points @ self.centroids.T
        return np.sqrt(np.maximum(squares, 0))

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and list of every copy of the vectors."""
        distances = self._distances(self.lifted(vectors))
        ranks = distances.argsort(1).argsort(1)
        return np.nonzero((ranks == 0) | (ranks < MOST_COPIES) & (distances <= COPY_RATIO * distances.min(1, keepdims=True)))

    def remoteness(self, queries: np.ndarray) -> np.ndarray:
        """Distance of each query to all lists, as a ratio of that to its nearest."""
        points = queries * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True))
        distances = self._distances(np.column_stack((points, np.zeros(len(points)))))
        return distances / np.maximum(distances.min(1, keepdims=True), 1e-12 * self.longest)


def _visit_ratio(index: CentroidIndex, rows: DataFrame, posted: DataFrame, asked: DataFrame, count: int) -> float:
    """The ratio within which queries find ``RECALL`` of their true neighbours, measured by
    comparing some of them with all rows."""
    some = asked.orderBy(F.xxhash64("vec_id")).limit(MEASURED_QUERIES).collect()
    if not some:
        return VISIT_RATIO
    ids, queries = np.array([r["vec_id"] for r in some]), np.array([r["vector"] for r in some])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near, scores = np.empty((len(ids), 0), np.int64), np.empty((len(ids), 0))
        for batch in batches:
            own = batch["vec_id"].to_numpy()
            new = queries @ np.array(batch["vector"].tolist()).T
            new[own == ids[:, None]] = -np.inf
            near, scores = np.hstack((near, np.broadcast_to(own, new.shape))), np.hstack((scores, new))
            if scores.shape[1] > count:
                top = np.argpartition(-scores, count - 1, 1)[:, :count]
                near, scores = np.take_along_axis(near, top, 1), np.take_along_axis(scores, top, 1)
        found = pd.DataFrame({"query": np.repeat(np.arange(len(ids)), near.shape[1]), "vec_id": near.ravel(), "score": scores.ravel()})
        yield found[found["score"] > -np.inf]

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (rows.mapInPandas(compare, "query long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query", "vec_id"))
    places = posted.select("vec_id", "list").join(F.broadcast(stored(true, "true-neighbours")), "vec_id").toPandas()
    if places.empty:
        return VISIT_RATIO
    places["ratio"] = index.remoteness(queries)[places["query"], places["list"]]
    needed = places.groupby(["query", "vec_id"])["ratio"].min()
    return max(VISIT_RATIO, float(np.quantile(needed, RECALL, method="higher")) * (1 + 1e-9))


def _best(query: np.ndarray, rough: np.ndarray, ids: np.ndarray, vectors: np.ndarray, least: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ``count`` of some vectors that score ``least`` or more, with exact scores, ties to smaller ids.
    ``rough`` holds the scores up to rounding."""
    bound = max(least, np.partition(rough, -count)[-count]) if len(ids) > count else least
    near = np.flatnonzero(rough >= bound - _rounding(rough))
    ids, scores = ids[near], (vectors[near] * query).sum(1)  # row by row, so equal vectors score the same
    order = np.lexsort((ids, -scores))[:count]
    order = order[scores[order] >= least]
    return ids[order], scores[order]


def _rounding(rough: np.ndarray) -> np.ndarray:
    return 1e-9 * np.maximum(1.0, np.abs(rough).max(-1))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` stored vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id, rank, vec_id, score``, nearest
    first and ties to the smaller id; a vector is never its own neighbour.  Vectors that
    can't be compared take no part.
    """
    rows = stored(usable(vectors), "vectors")
    total, longest = rows.agg(F.count("*"), F.max(F.expr("sqrt(aggregate(vector, 0D, (a, x) -> a + x * x))"))).first()
    schema = "query_id long, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toLocalIterator()])
    lists = total // LIST_ROWS
    index = CentroidIndex(sample, max(1, min(MAX_LISTS, len(sample), lists, isqrt(SHORT_LISTS * lists))), longest)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000]
                row, lists = index.lists_of(np.array(part["vector"].tolist()))
                yield part.iloc[row].assign(list=lists)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                remoteness = index.remoteness(np.array(part["vector"].tolist()))
                near = remoteness <= reach
                first = np.zeros_like(near)
                np.put_along_axis(first, remoteness.argsort(1)[:, :FIRST_LISTS], True, 1)
                yield part.assign(first=[np.flatnonzero(r) for r in near & first], rest=[np.flatnonzero(r) for r in near & ~first])

    columns = "vec_id long, vector array<double>"
    posted = stored(rows.mapInPandas(post, f"{columns}, list long"), "posting-lists")
    asked = stored(usable(queries), "queries")
    reach = _visit_ratio(index, rows, posted, asked, count)
    visits = stored(asked.mapInPandas(visit, f"{columns}, first array<long>, rest array<long>"), "visits")
    lengths = stored(posted.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")), "list-parts")

    def search(lists: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(lists) and len(asked):
            ids, vectors = lists["vec_id"].to_numpy(), np.array(lists["vector"].tolist())
            step = max(1, SCORES // len(ids))
            for at in range(0, len(asked), step):
                part = asked.iloc[at:at + step]
                own, queries, least = part["vec_id"].to_numpy(), np.array(part["vector"].tolist()), part["least"].to_numpy()
                rough = queries @ vectors.T
                for i in np.flatnonzero(rough.max(1) >= least - _rounding(rough)):
                    near, scores = _best(queries[i], rough[i], ids, vectors, least[i], count + 1)
                    other = near != own[i]
                    found.append((np.full(other.sum(), own[i]), near[other], scores[other]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    def searched(visits: DataFrame, lists: str) -> DataFrame:
        """Neighbours in the lists that the column ``lists`` names for each query, from its score ``least`` on."""
        visitors = visits.select(F.explode(lists).alias("list")).groupBy("list").agg(F.ceil(F.count("*") / PART_QUERIES).alias("shares"))
        cuts = F.broadcast(stored(lengths.join(visitors, "list"), "list-cuts"))
        kept = posted.join(cuts, "list").select(
            "list", F.expr("pmod(xxhash64(vec_id), parts)").alias("part"), F.explode(F.expr("sequence(0L, shares - 1)")).alias("share"), "vec_id", "vector")
        asked = visits.select("vec_id", "vector", "least", F.explode(lists).alias("list")).join(cuts, "list").select(
            "list", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), F.expr("pmod(xxhash64(vec_id), shares)").alias("share"), "vec_id", "vector", "least")
        keys = ["list", "part", "share"]
        return kept.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, schema)

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))

    anything = F.lit(float("-inf"))
    first = stored(best(searched(visits.withColumn("least", anything), "first")), "first-neighbours")
    last = first.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("last"))
    rest = visits.join(last, "vec_id", "left").withColumn("least", F.coalesce("last", anything))
    return best(first.drop("rank").unionByName(searched(rest, "rest"))).select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
