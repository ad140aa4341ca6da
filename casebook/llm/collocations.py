"""Phrases whose words occur together more often than by chance, per language.

Frequent phrases are found without counting every phrase exactly.  Their hashes are dealt into
buckets, and each bucket is read through a Misra-Gries summary: a set of counters that, when
full, lowers all of them by as much as the surplus ones hold.  With more counters than the
bucket's occurrences divided by the least frequency, no phrase of that frequency can sink to
zero.  Summaries made by different tasks merge by the same rule.

Phrases of up to two words go first.  A longer phrase can't be more frequent than its parts, so
only phrases whose word pairs all survived are summarised next.  A last pass counts what survived
exactly, by the phrases themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.storage import stored
from casebook.llm.words import byte_class, hashes, mixed, slices, text_bytes

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"

SPACES = byte_class(" \t")
BREAKS = byte_class(".,;:!?\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes of text that a task works on at a time, and phrases it gathers before it passes them on.
SLICE_BYTES = 1 << 20
GATHERED = 2_000_000
# Survivors are recognised by a Bloom filter with this many bits for each, within these powers of
# two.  A full filter lets more phrases into the exact count and changes no result.
BITS_EACH, LEAST_BITS, MOST_BITS = 64, 20, 28


# Columns of counted phrases: how they are gathered, and their type.
COUNTED = {"lang": (pa.string(), pa.string()), "words": (pa.int32(), pa.int32()), "phrase": (pa.binary(), pa.string()),
           "a": (pa.int64(), pa.int64())}


class Phrases:
    """Words of a slice of texts, and the hashes of all phrases in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        """``offsets`` are the first bytes of the texts, ``seeds`` a number for each text's
        language."""
        self.data = LOWER[data]
        inside = ~(SPACES | BREAKS)[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = offsets[offsets < len(data)]
        begins[heads] = inside[heads]
        self.starts = np.flatnonzero(begins)
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        self.ends = np.flatnonzero(ends) + 1
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        # Both numbers only grow, so two words share a piece of a text where their sums agree.
        self.piece = np.cumsum(BREAKS[self.data])[self.starts] + self.text
        self.words = hashes(self.data, self.starts, inside) ^ seeds[self.text]

    def of(self, lengths: range, known: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length its phrases' hashes and first words.  With ``known``, only phrases
        whose word pairs it knows."""
        words, piece, hashed, good = self.words, self.piece, self.words, None
        for n in range(1, lengths[-1] + 1):
            if n > len(words):
                return
            if n > 1:
                hashed = mixed(hashed[:-1] * np.uint64(3) + words[n - 1:])
            if n == 2 and known:
                pairs = good = known(hashed)
            elif n > 2 and known:
                good = good[:-1] & pairs[n - 2:]
            if n in lengths:
                whole = piece[n - 1:] == piece[:len(piece) - n + 1]
                first = np.flatnonzero(whole if good is None else whole & good)
                yield n, hashed[first], first


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Phrases, list[str], np.ndarray]]:
    """The phrases of all texts, with the languages and each text's language number."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        names, code = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
        seeds = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names], np.uint64)[code]
        for start, stop in slices(data, offsets, BREAKS, SLICE_BYTES):
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets, stop, "left")
            yield (Phrases(data[start:stop], np.maximum(offsets[first:last] - start, 0), seeds[first:last]),
                   names, code[first:last])


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash; hashes in order have their buckets in order."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """Misra-Gries counters for one bucket.

    ``capacity`` must be at least the occurrences added, divided by the frequency from which
    nothing may be lost.  What is added is merged once as much has come as the counters hold, so
    the cost stays in proportion to the input.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = self.held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > max(self.held, 100_000):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = merged(*map(np.concatenate, zip(*self.parts))) if self.parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        if len(keys) > self.capacity:
            surplus = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.lost += surplus
            keep = counts > surplus
            keys, counts = keys[keep], counts[keep] - surplus
        self.parts, self.waiting, self.held = [(keys, counts)], 0, len(keys)
        return keys, counts

    def frequent(self, least: int) -> np.ndarray:
        """Keys that may have occurred ``least`` times: all that did, and few others."""
        keys, counts = self.merge()
        return keys[counts + self.lost >= least]


def _filter(found: DataFrame) -> tuple[int, np.ndarray]:
    """A Bloom filter of all hashes ``found``, as the logarithm of its size and its bits.  A hash
    has two of them, named by its first and by its last bits."""
    bits = min(max((found.count() * BITS_EACH).bit_length(), LEAST_BITS), MOST_BITS)
    places = F.array(F.shiftrightunsigned("hash", 64 - bits), F.col("hash").bitwiseAND(F.lit((1 << bits) - 1)))
    place = F.col("place") + 1
    rows = (found.select(F.explode(places).alias("place")).groupBy(F.bitmap_bucket_number(place).alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros((1 << bits) // 8, np.uint8)
    for r in rows:
        table[(r["block"] - 1) * 4096:r["block"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bits, table


def _tester(bits: int, table: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    def marked(place: np.ndarray) -> np.ndarray:
        return table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1

    def known(keys: np.ndarray) -> np.ndarray:
        return (marked(keys >> np.uint64(64 - bits)) & marked(keys & np.uint64((1 << bits) - 1))).astype(bool)

    return known


def _frequent_hashes(docs: DataFrame, lengths: range, least: int, pairs: DataFrame | None) -> DataFrame:
    """Hashes of all phrases of these lengths that occur ``least`` times, and of few others."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = None if pairs is None else spark.sparkContext.broadcast(_filter(pairs))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = known and _tester(*known.value)

        def dealt(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            """One row for each bucket.  Keys are in order, so a bucket's lie side by side."""
            bucket = _bucket(keys, buckets)
            first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            ends = np.append(first[1:], len(keys))
            counts = counts.astype(np.uint32)
            # A phrase that is frequent already needs no room in the summary.
            mass = np.add.reduceat(np.where(counts < least, counts, 0).astype(np.int64), first)
            return pa.record_batch([
                pa.array(bucket[first]), pa.array(mass),
                pa.array([keys[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], ["bucket", "mass", "keys", "counts"])

        parts, waiting = [], 0
        for phrases, _, _ in _slices(batches):
            for _, keys, _ in phrases.of(lengths, test):
                parts.append(np.unique(keys, return_counts=True))
                waiting += len(parts[-1][0])
            if waiting > GATHERED:
                keys, counts = merged(*map(np.concatenate, zip(*parts)))
                parts, waiting = [(keys, counts)], len(keys)
                if waiting > GATHERED // 2:
                    yield dealt(keys, counts)
                    parts, waiting = [], 0
        if waiting:
            yield dealt(*merged(*map(np.concatenate, zip(*parts))))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come bucket by bucket, each with the mass of its whole bucket."""
        now, summary, sure = None, None, []

        def ready() -> pa.RecordBatch:
            found = np.unique(np.concatenate([summary.frequent(least), *sure]))
            return pa.record_batch([pa.array(found.view(np.int64))], ["hash"])

        for batch in batches:
            for bucket, mass, keys, counts in zip(*(batch.column(c) for c in ("bucket", "mass", "keys", "counts"))):
                if bucket.as_py() != now:
                    if summary:
                        yield ready()
                    now, summary, sure = bucket.as_py(), Summary(mass.as_py() // least + 1), []
                keys, counts = np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)
                sure.append(keys[counts >= least])
                summary.add(keys[counts < least], counts[counts < least])
                if len(sure) > 1000:
                    sure = [np.unique(np.concatenate(sure))]
        if summary:
            yield ready()

    rows = docs.mapInArrow(gather, "bucket int, mass long, keys binary, counts binary")
    whole = rows.withColumn("mass", F.sum("mass").over(Window.partitionBy("bucket")))
    return stored(whole.mapInArrow(summarise, "hash long"), "frequent-hashes")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    ``docs`` has ``text`` and ``lang``; a NULL text is empty and a NULL language is ``und``.
    Letters A to Z are lower-cased.  A phrase lies within one text, between punctuation marks
    and line ends.  Returns ``lang, words, phrase, a`` (occurrences, overlaps included); the rows
    with ``words`` 0 hold the number of words of each language.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    found = _frequent_hashes(docs, range(1, min(2, longest) + 1), least, None)
    if longest > 2:
        found = found.union(_frequent_hashes(docs, range(3, longest + 1), least, found))
    known = docs.sparkSession.sparkContext.broadcast(_filter(found))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = _tester(*known.value)
        total: dict[str, int] = {}
        seen: dict[int, list] = {}

        def counted() -> pa.RecordBatch:
            """One row for each bucket that any of the phrases fall into."""
            keys = np.array([*seen, *[0] * len(total)], np.uint64)
            rows = [*seen.values(), *([lang, 0, b"", n] for lang, n in total.items())]
            bucket = _bucket(keys, buckets)
            order = np.argsort(bucket, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if rows else np.zeros(0, np.int64)
            offsets = pa.array(np.append(first, len(rows)), pa.int32())
            values = zip(*(rows[i] for i in order)) if rows else ((),) * 4
            return pa.record_batch(
                [pa.array(bucket[order][first])]
                + [pa.ListArray.from_arrays(offsets, pa.array(v, kind).cast(to)) for v, (kind, to) in zip(values, COUNTED.values())],
                ["bucket", *COUNTED])

        for phrases, names, code in _slices(batches):
            for lang, n in enumerate(np.bincount(code[phrases.text], minlength=len(names))):
                total[names[lang]] = total.get(names[lang], 0) + int(n)
            for n, keys, first in phrases.of(range(1, longest + 1), test):
                hit = np.flatnonzero(test(keys))
                keys, at, counts = np.unique(keys[hit], return_index=True, return_counts=True)
                at = first[hit[at]]
                for key, i, c in zip(keys.tolist(), at.tolist(), counts.tolist()):
                    if row := seen.get(key):
                        row[3] += c
                    else:
                        phrase = phrases.data[phrases.starts[i]:phrases.ends[i + n - 1]].tobytes()
                        seen[key] = [names[code[phrases.text[i]]], n, b" ".join(phrase.split()), c]
            if len(seen) > GATHERED // 5:
                yield counted()
                total, seen = {}, {}
        yield counted()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting, held = [], 0, 0

        def summed() -> pa.Table:
            whole = pa.concat_tables(parts).group_by(["lang", "words", "phrase"], use_threads=False).aggregate([("a", "sum")])
            return whole.rename_columns({"a_sum": "a"}).select(list(COUNTED))

        for batch in batches:
            parts.append(pa.table({c: batch.column(c).flatten() for c in COUNTED}))
            waiting += len(parts[-1])
            if waiting > max(held, GATHERED // 5):
                parts = [summed()]
                waiting, held = 0, len(parts[0])
        if parts:
            yield from summed().combine_chunks().to_batches()

    lists = "bucket int, lang array<string>, words array<int>, phrase array<string>, a array<long>"
    return (docs.mapInArrow(count, lists).repartition("bucket").mapInArrow(add_up, "lang string, words int, phrase string, a long")
            .where((F.col("a") >= least) | (F.col("words") == 0)))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words stick together most.

    A phrase of ``a`` occurrences among ``n`` words, cut into parts with ``l`` and ``r``
    occurrences, scores ``1000 a n / (l r)``, rounded down: how many thousandths as often as by
    chance the parts meet.  Its weakest cut counts, the first one among equals.  A phrase that
    never occurs outside a longer one is left out.  Ties go to the more frequent phrase, then to
    the one first in byte order.  Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    size = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    phrases = counts.where("words > 1")
    inner = phrases.where("words > 2").select("lang", "a", F.expr(
        "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))) AS phrase"))
    parts = counts.where("words > 0").select("lang", "phrase", "a")
    cuts = (phrases.join(inner, ["lang", "phrase", "a"], "left_anti")
            .select("lang", "phrase", "a", "words", F.expr("explode(sequence(1, words - 1)) AS k"))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
            .join(parts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(parts.toDF("lang", "right", "r"), ["lang", "right"])
            .join(size, "lang"))
    exact = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"(1000 * {exact('a')} * {exact('n')}) DIV ({exact('l')} * {exact('r')})")
    weakest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("*", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
