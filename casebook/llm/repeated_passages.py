"""Passages that repeat across documents, by content-defined chunks.

A rolling gear hash over the last 16 bytes decides where a chunk ends, so the same passage
falls into the same chunks wherever it stands, and an insertion changes only the chunks it
touches.  Chunks are compared by digest.  The first place of each stays; in all other places
neighbouring repeated chunks form a passage.  A repeat hardly ever begins and ends with a chunk,
so each passage then grows at both ends for as long as the text there agrees with its first place.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.storage import stored

# A chunk ends where these bits of the hash are zero, at every 32nd byte on average, but
# not before LEAST bytes and at the latest after MOST.
BOUNDARY_BITS = np.uint32(0x1F << 11)
LEAST_BYTES, MOST_BYTES = 16, 1024
# Shorter repeats are phrases rather than passages.
LEAST_WORDS = 20
# Characters by which a passage can grow at either end.  Text that goes on for longer without
# a common chunk is rare: one chunk in a thousand has this length.
REACH = 256
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a text end."""
    values = GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8):  # doubles the window each time
        values[shift:] += values[:-shift] << np.uint32(shift)
    ends, last = [], 0
    for end in (np.flatnonzero(values & BOUNDARY_BITS == 0) + 1).tolist() + [len(data)]:
        while end - last > MOST_BYTES:
            last += MOST_BYTES
            ends.append(last)
        if end - last >= LEAST_BYTES:
            ends.append(end)
            last = end
    if last < len(data):
        ends.append(len(data))
    return ends


def chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end`` (in characters, end exclusive), ``words`` and ``digest`` of each chunk."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tables = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = text.encode("utf-8", "replace")
                ends = chunk_ends(data)
                array = np.frombuffer(data, np.uint8)
                at = np.array(ends) - 1
                # Continuation bytes of a character don't count, so a split one belongs to its first chunk.
                places = at + 1 if len(data) == len(text) else np.cumsum((array & 0xC0) != 0x80)[at]
                spaces = np.cumsum((array == 32) | (array == 10))[at]
                digests = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip([0, *ends], ends)]
                tables.append(pd.DataFrame({
                    "doc_id": doc_id, "start": np.concatenate(([0], places[:-1])).astype(np.int32), "end": places.astype(np.int32),
                    "words": np.diff(spaces, prepend=0).astype(np.int32), "digest": np.array(digests, np.uint64).view(np.int64)}))
            if tables:
                yield pd.concat(tables)

    return (docs.where("doc_id IS NOT NULL AND length(text) > 0").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(cut, "doc_id long, start int, end int, words int, digest long"))


def surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Text beside each of ``places`` (``doc_id, place, backward``): what follows the place, or what
    precedes it, read backward.  Adds it as ``beside``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows = ["place", "backward", "doc_id", "beside"], []
        for batch in batches:
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"]):
                for code in wanted.tolist():
                    place, backward = code >> 1, code & 1
                    beside = text[max(0, place - REACH):place][::-1] if backward else text[place:place + REACH]
                    rows.append((place, bool(backward), doc_id, beside))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        yield pd.DataFrame(rows, columns=columns)

    wanted = places.distinct().groupBy("doc_id").agg(F.collect_list(F.expr("2L * place + int(backward)")).alias("wanted"))
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Rows that share an id give several texts for a place, of which one is taken.
    return (texts.join(wanted, "doc_id").mapInPandas(cut, "place int, backward boolean, doc_id long, beside string")
            .groupBy("doc_id", "place", "backward").agg(F.min("beside").alias("beside")))


def _agreement(a: Column, b: Column) -> Column:
    """How far two texts agree from their beginning: ``length`` in characters, and ``words`` by blanks."""

    @F.pandas_udf("length int, words int")
    def agreement(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        same = [commonprefix(pair) for pair in zip(a, b)]
        return pd.DataFrame({"length": [len(s) for s in same], "words": [s.count(" ") + s.count("\n") for s in same]}, dtype=np.int32)

    return agreement(a, b)


def _grown(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Move both ends of each passage to where its text and that of its first place part."""
    edges = passages.select("doc_id", "passage", F.expr("""inline(array(
        named_struct('place', start, 'backward', true, 'other_id', first.doc_id, 'other_place', first.start),
        named_struct('place', end, 'backward', false, 'other_id', last.doc_id, 'other_place', last.end)))"""))
    others = edges.select(F.col("other_id").alias("doc_id"), F.col("other_place").alias("place"), "backward")
    beside = stored(surroundings(docs, edges.select("doc_id", "place", "backward").union(others)), "surroundings")
    other = beside.toDF("other_id", "other_place", "backward", "other_beside")
    more = (edges.join(beside, ["doc_id", "place", "backward"]).join(other, ["other_id", "other_place", "backward"])
            .select("doc_id", "passage", "backward", _agreement("beside", "other_beside").alias("more"))
            .groupBy("doc_id", "passage").agg(F.sum("more.words").alias("more_words"), F.sum(F.expr("if(backward, more.length, 0)")).alias("before"),
                                              F.sum(F.expr("if(backward, 0, more.length)")).alias("after")))
    return passages.join(more, ["doc_id", "passage"]).select(
        "doc_id", (F.col("start") - F.col("before")).cast("int").alias("start"), (F.col("end") + F.col("after")).cast("int").alias("end"),
        (F.col("words") + F.col("more_words")).cast("int").alias("words"), F.col("first.doc_id").alias("first_doc_id"),
        (F.col("first.start") - F.col("before")).cast("int").alias("first_start"))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that stand elsewhere before, by ``doc_id`` and place.

    Returns ``doc_id, start, end, words`` and ``first_doc_id, first_start``, where the passage's
    beginning stands first.  The passages of a document don't overlap.  Removing all of them leaves
    one copy of each.  Texts of any length are compared whole.  Rows without an id, NULL and empty
    texts have no passages; rows that share an id count as one document.
    """
    pieces = stored(chunks(docs), "chunks")
    first = (pieces.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").select("digest", "first"))
    repeats = pieces.join(first, "digest").where("doc_id <> first.doc_id OR start <> first.start")
    by_place = Window.partitionBy("doc_id").orderBy("start", "end")
    joined = (repeats.withColumn("opens", F.when(F.lag("end").over(by_place) >= F.col("start"), 0).otherwise(1))
              .withColumn("passage", F.sum("opens").over(by_place)))
    last = F.struct(F.col("first.doc_id").alias("doc_id"), (F.col("first.start") + F.col("end") - F.col("start")).alias("end"))
    passages = stored(joined.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
        F.min_by("first", "start").alias("first"), F.max_by(last, "start").alias("last")), "passages")
    # Where two passages grew into each other, the later one begins at the end of the earlier.
    taken = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (_grown(docs, passages).where(F.col("words") >= least_words)
            .withColumn("cut", F.greatest(F.lit(0), F.coalesce(taken, F.lit(0)) - F.col("start"))).where("start + cut < end")
            .select("doc_id", (F.col("start") + F.col("cut")).alias("start"), "end", "words", "first_doc_id",
                    (F.col("first_start") + F.col("cut")).alias("first_start")))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of the documents that repeat an earlier one."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
