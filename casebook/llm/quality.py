"""Quality of documents by word vectors and a small network.

Word vectors come from random indexing: every word has a fixed random vector with few entries, and
its word vector is the sum of those of its neighbours over the whole corpus.  Words that occur in
the same company so get similar vectors, whatever they look like.  Words are kept apart by hash
classes, which bounds the table; every word of every text counts.

A document is the mean and the spread of its words' vectors, and how close neighbours are to each
other, which shows texts that say the same word over and over.  A network with one hidden layer
learns from labelled documents which are good, and a temperature fitted on documents it hasn't
seen makes its outputs probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.toxicity import held_out
from casebook.llm.words import byte_class, hashes, slices, text_bytes

# The network is fitted on at most this many labelled documents, those with the smallest id hashes.
TRAINING_DOCUMENTS = 20_000
CLASS_BITS = 14
DIMENSIONS = 64
ENTRIES = 2
NEIGHBOURS = 2
# Rows of the word table that are summed together.
BLOCK = 256
HIDDEN = 32
ROUNDS = 60
THRESHOLD = 0.3
SLICE_BYTES = 1 << 18

SPACES = byte_class(" \t\n\x0b\x0c\r")
LETTERS = byte_class("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") | (np.arange(256) > 127)


def word_classes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of the texts: for each word its class and the number of its text.  A word is a run
    of letters and digits, upper and lower case apart, or any other single character."""
    data, offsets = text_bytes(texts)
    for start, stop in slices(data, offsets, SPACES, SLICE_BYTES):
        part = data[start:stop]
        letters, inside = LETTERS[part], ~SPACES[part]
        begins = inside.copy()
        begins[1:] &= ~(letters[1:] & letters[:-1])
        first = np.searchsorted(offsets, start, "right") - 1
        heads = np.maximum(offsets[first:np.searchsorted(offsets, stop)] - start, 0)
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        yield ((hashes(part, starts, inside) >> np.uint64(64 - CLASS_BITS)).astype(np.int64),
               np.searchsorted(offsets, starts + start, "right") - 1)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each class's random vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (1 << CLASS_BITS, ENTRIES)), rng.choice((-1.0, 1.0), (1 << CLASS_BITS, ENTRIES))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of length 1 for each word class, from all texts of ``docs``.  Classes that never
    occur have zeros.  The table has a fixed size, and tasks pass on their sums alone."""
    size = BLOCK * DIMENSIONS

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total = np.zeros(DIMENSIONS << CLASS_BITS)
        for batch in batches:
            for words, text in word_classes(batch.column("text")):
                for step in range(1, NEIGHBOURS + 1):
                    near = text[step:] == text[:-step]
                    left, right = words[:-step][near], words[step:][near]
                    for word, other in ((left, right), (right, left)):
                        for entry in range(ENTRIES):
                            total += np.bincount(word * DIMENSIONS + places[other, entry], signs[other, entry], len(total))
        parts = total.reshape(-1, size)
        used = np.flatnonzero(parts.any(1))
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["block", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums")):
                total[block] = total.get(block, 0) + np.frombuffer(sums.as_buffer())
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([s.tobytes() for s in total.values()], pa.binary())], ["block", "sums"])

    schema = "block int, sums binary"
    table = np.zeros((1 << CLASS_BITS, DIMENSIONS))
    for row in docs.select("text").mapInArrow(neighbours, schema).repartition("block").mapInArrow(added, schema).collect():
        table[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["sums"]).reshape(BLOCK, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """For each text the mean and the standard deviation of its words' vectors, the mean cosine of
    neighbours and of its eighth power, and the logarithm of the number of words.  A text without
    words has zeros."""
    sums, squares = np.zeros((len(texts), DIMENSIONS)), np.zeros((len(texts), DIMENSIONS))
    close, words = np.zeros((len(texts), 2)), np.zeros((len(texts), 1))
    last, last_text = None, -1
    for classes, text in word_classes(texts):
        if not len(classes):
            continue
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        found, at = vectors[classes], text[first]
        sums[at] += np.add.reduceat(found, first)
        squares[at] += np.add.reduceat(found * found, first)
        words[at, 0] += np.diff(np.append(first, len(text)))
        cosine = np.append(0, (found[1:] * found[:-1]).sum(1))
        cosine[first] = 0
        if text[0] == last_text:  # a long text goes on
            cosine[0] = found[0] @ last
        last, last_text = found[-1], text[-1]
        close[at] += np.add.reduceat(np.column_stack((cosine, cosine ** 8)), first)
    mean = sums / np.maximum(words, 1)
    return np.hstack([mean, np.sqrt(np.maximum(squares / np.maximum(words, 1) - mean * mean, 0)),
                      close / np.maximum(words, 1), np.log1p(words)])


@dataclass
class QualityModel:
    """Word vectors, the network's weights and its temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh((features - self.centre) / self.scale @ self.hidden + self.hidden_bias)
        return (inner @ self.out + self.out_bias) / self.temperature

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled(texts, self.vectors)), -50, 50)))


def _fit_network(model: QualityModel, x: np.ndarray, good: np.ndarray) -> None:
    """Adam on the cross-entropy, with a weak pull of all weights to zero."""
    rng = np.random.default_rng(5)
    x = (x - model.centre) / model.scale
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(ROUNDS):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            inner = np.tanh(x[batch] @ weights[0] + weights[1])
            wrong = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -50, 50))) - good[batch]) / len(batch)
            back = wrong[:, None] * weights[2] * (1 - inner * inner)
            step += 1
            for i, slope in enumerate((x[batch].T @ back, back.sum(0), inner.T @ wrong, wrong.sum(keepdims=True))):
                slope = slope + 1e-4 * weights[i]
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.001 * (slope * slope - second[i])
                weights[i] -= 0.003 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    model.hidden, model.hidden_bias, model.out, model.out_bias = *weights[:3], float(weights[3][0])


def _fit_temperature(logits: np.ndarray, good: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    candidates = np.geomspace(0.25, 20, 200)
    loss = [np.logaddexp(0, np.where(good == 1, -logits, logits) / t).sum() for t in candidates]
    return float(candidates[int(np.argmin(loss))])


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Word vectors come from all texts, labelled or not.  A fifth of the labelled documents sets
    the temperature.  If they don't hold both classes, every text gets their share of good ones,
    drawn a little towards one half.
    """
    vectors = word_vectors(docs)
    known = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in pooled(texts, vectors).astype(np.float32)], pa.binary())

    rows = sorted(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", features("text").alias("x")).collect())
    width = 2 * DIMENSIONS + 3
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows], float).reshape(-1, width)
    good = np.array([r["quality"] for r in rows], float)
    model = QualityModel(vectors, np.zeros(width), np.ones(width), np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0)
    if len(set(good)) < 2:
        model.out_bias = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
        return model
    model.centre, model.scale = x.mean(0), np.maximum(x.std(0), 1e-6)
    aside = np.arange(len(x)) % 5 == 0
    if len(set(good[aside])) == 2 and len(set(good[~aside])) == 2:
        _fit_network(model, x[~aside], good[~aside])
        model.temperature = _fit_temperature(model.logits(x[aside]), good[aside])
    else:
        _fit_network(model, x, good)
    return model


def quality(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good.  NULL counts as an empty text, which has one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return score(text)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model of the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
