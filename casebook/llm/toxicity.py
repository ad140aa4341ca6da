"""Toxic passages by maximum-scoring segments.

Every word has a score: its log-odds between toxic and clean labelled documents under a
Dirichlet prior, where that differs significantly from zero, else a small penalty.  A
rarer word takes the log-odds of its first letters, so inflected and disguised forms are
known as well.  One linear scan finds all maximal segments of a text, those whose sum no
longer or shorter segment around them beats (Ruzzo and Tompa).

Long clean texts have high sums by chance.  By extreme-value statistics (Karlin and
Altschul) a clean text of n words has about ``K n exp(-L s)`` segments that score ``s`` or
more; the sum of what a document's segments exceed that by is its evidence.  A logistic
curve fitted on the labelled documents turns the evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.storage import forget, stored

# The model is fitted on at most this many labelled documents, those with the smallest id
# hashes.
TRAINING_DOCUMENTS = 20_000
PRIOR = 0.5
STEM_LETTERS = 4
# A word counts where its log-odds are this many standard errors above zero, and this high:
# long documents are toxic more often, which gives all common words slightly raised odds.
SIGNIFICANT_Z = 3.0
LEAST_ODDS = 1.0
PENALTY = 0.1
THRESHOLD = 0.5

WORD = re.compile(r"\w+")
RESULT = "score double, passages array<struct<start: int, end: int, score: double>>"
RESULT_IN_ARROW = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])


def lowered(text: str | None) -> str:
    """Lower case with every character in its place: only the dotted capital I would grow."""
    return (text or "").replace("İ", "I").lower()


def tokens(text: str | None) -> set[str]:
    """Distinct words of a text, and the stems of its longer words, marked with a star."""
    words = set(WORD.findall(lowered(text)))
    return words | {w[:STEM_LETTERS] + "*" for w in words if len(w) > STEM_LETTERS}


def maximal_segments(hits: list[tuple[int, float]], penalty: float) -> list[tuple[int, int, float]]:
    """All maximal segments ``(first, last, sum)`` of a row of words in which those at the
    positions in ``hits`` have the given scores and all others cost ``penalty`` each.

    Reads each hit once.  Candidates stay on a stack with the running sum before and after
    them; a new one swallows earlier ones as long as that makes a larger sum.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, at = 0.0, -1
    for position, score in hits:
        total -= penalty * (position - at - 1)
        before, total, at = total, total + score, position
        if score <= 0:
            continue
        first = position
        while True:
            # Candidates that start at no lower a sum can't extend the new one, now or later.
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= before:
                j -= 1
            if j < 0 or stack[j][3] >= total:
                stack.append((first, position, before, total))
                break
            first, before = stack[j][0], stack[j][2]
            del stack[j:]
    return [(first, last, after - before) for first, last, before, after in stack]


@dataclass
class ToxicityModel:
    """Scores of words and stems, extreme-value parameters, and the logistic curve."""

    scores: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0  # L
    density: float = 1.0  # K
    offset: float = -20.0
    slope: float = 0.0

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        known = self.scores
        return [(i, known[k]) for i, w in enumerate(words) if (k := w) in known or (k := w[:STEM_LETTERS] + "*") in known and len(w) > STEM_LETTERS]

    def passages(self, words: int, hits: list[tuple[int, float]]) -> tuple[float, list[tuple[int, int, float]]]:
        """Evidence for toxicity in a text of so many words, and the segments that make it up."""
        expected = math.log(max(self.density * words, 1.0))
        found = [(a, b, self.decay * s - expected) for a, b, s in maximal_segments(hits, PENALTY)]
        found = [x for x in found if x[2] > 0]
        return sum(x[2] for x in found), found

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.offset + self.slope * evidence))))

    def judge(self, text: str | None) -> dict:
        text = lowered(text)
        words = WORD.findall(text)
        evidence, found = self.passages(len(words), self.hits(words))
        if found:
            spans = [m.span() for m in WORD.finditer(text)]
            found = [{"start": spans[a][0], "end": spans[b][1], "score": s} for a, b, s in found]
        return {"score": self.probability(evidence), "passages": found}


def _fit_extremes(scores: dict[str, float], clean: list[tuple[int, list[tuple[int, float]]]]) -> tuple[float, float]:
    """L, where exp(L * score) of a clean document's words averages one, and K, from the
    number of segments that clean documents have.  ``clean`` has words and hits of each."""
    words = sum(n for n, _ in clean) or 1
    values = np.array([s for _, hits in clean for _, s in hits] + [max(scores.values(), default=1.0)])  # never empty
    share = 1 / (words + 1)
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        rest = (1 - len(values) * share) * math.exp(-middle * PENALTY)
        low, high = (middle, high) if rest + share * np.exp(np.minimum(middle * values, 700)).sum() < 1 else (low, middle)
    segments = [s for _, hits in clean for *_, s in maximal_segments(hits, PENALTY)] or [float(values[-1])]
    return low, len(segments) / words * math.exp(min(low * min(segments), 700))


def _fit_logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope by Newton's method, with a weak pull to zero that keeps perfectly
    separated classes finite."""
    x = np.column_stack((np.ones(len(evidence)), np.minimum(evidence, 20.0)))
    w, pull = np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def _sketch(text: str | None) -> tuple[int, int, int]:
    """Three min-hashes of the text's word triples; near copies share most of them."""
    words = lowered(text).split()
    triples = {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}
    hashes = np.array([xxhash.xxh64_intdigest(t) for t in triples], np.uint64)
    return tuple(int((hashes * np.uint64(odd)).min() >> np.uint64(1)) for odd in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Of near copies one is used, since the words of a text copied often would look like a
    sign of its label.  Without documents of both classes every text gets
    a probability near zero.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit))

    @F.pandas_udf("a long, b long, c long")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sketch(t) for t in texts], columns=["a", "b", "c"])

    @F.pandas_udf("array<string>")
    def tokens_of(texts: pd.Series) -> pd.Series:
        return pd.Series([list(tokens(t)) for t in texts])

    sample = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
                    .select("doc_id", "text", "toxic", sketches("text").alias("sketch")), "labelled-sample")
    rows = sample.select("doc_id", "toxic", "sketch.*").toPandas().sort_values(["doc_id", "toxic"])
    for part in "abc":
        rows = rows.drop_duplicates(part)
    sizes = rows["toxic"].value_counts()
    if len(sizes) < 2:
        return ToxicityModel()
    distinct = docs.sparkSession.createDataFrame(rows[["doc_id", "toxic"]])
    sample = sample.join(F.broadcast(distinct), ["doc_id", "toxic"]).select("text", "toxic")

    # Documents that hold a token, against those that don't, in either class.
    odds = "ln((toxic + {p}) / ({t} - toxic + {p})) - ln((clean + {p}) / ({c} - clean + {p}))"
    error = "sqrt(1 / (toxic + {p}) + 1 / (clean + {p}))"
    numbers = {"p": f"{PRIOR}D", "t": sizes[1], "c": sizes[0]}
    counted = (sample.select("toxic", F.explode(tokens_of("text")).alias("token")).groupBy("token")
               .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
               .select("token", F.expr(odds.format(**numbers)).alias("odds"), F.expr(error.format(**numbers)).alias("error")))
    model = ToxicityModel({r["token"]: r["odds"] for r in counted.where(f"odds > {LEAST_ODDS} AND odds > {SIGNIFICANT_Z} * error").collect()})

    @F.pandas_udf("words int, at array<int>, score array<double>")
    def hits_of(texts: pd.Series) -> pd.DataFrame:
        found = [(len(words), model.hits(words)) for words in (WORD.findall(lowered(t)) for t in texts)]
        return pd.DataFrame([(n, [i for i, _ in hits], [s for _, s in hits]) for n, hits in found], columns=["words", "at", "score"])

    texts = [(r["toxic"], r["words"], list(zip(r["at"], r["score"]))) for r in sample.select("toxic", hits_of("text").alias("h")).select("toxic", "h.*").collect()]
    model.decay, model.density = _fit_extremes(model.scores, [(n, hits) for toxic, n, hits in texts if not toxic])
    evidence = np.array([model.passages(n, hits)[0] for _, n, hits in texts])
    model.offset, model.slope = _fit_logistic(evidence, np.array([toxic for toxic, *_ in texts], float))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score`` (probability that the text is toxic) and its toxic ``passages`` (``start``,
    ``end`` in characters, end exclusive, and evidence).  NULL and empty texts have none."""

    @F.arrow_udf(RESULT)
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget()
        for texts in batches:  # one text at a time, since a batch may hold many megabytes
            yield pa.array((model.judge(t.as_py()) for t in texts), RESULT_IN_ARROW)

    return of_batches(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_training_fold(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    return docs.where(toxicity(F.col("text"), model)["score"] < threshold)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model of the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_on_training_fold(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return judged.select("doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.passages")
