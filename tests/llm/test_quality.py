"""Quality scores on made-up documents: good ones are prose, bad ones repeat words or shout."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from casebook.llm import quality as Q

SCHEMA = "doc_id long, text string, score double, label int"


def made_up(n):
    """Documents whose ids divisible by 3 are bad."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randrange(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(20, 120))
        if i % 3:
            text = " ".join(text).capitalize() + "."
        else:
            text = " ".join([text[0]] * len(text)) if i % 2 else "!! ".join(text).upper()
        rows.append((i, text, 0.5, 7))
    return rows


@pytest.fixture(scope="module")
def fitted(spark):
    docs = spark.createDataFrame(made_up(900), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    return docs, Q.fit_quality(docs, labels)


def test_unseen_documents_are_told_apart(spark, fitted):
    docs, model = fitted
    rows = docs.where("doc_id >= 600").withColumn("good", Q.quality(docs["text"], model)).collect()
    right = np.mean([(r["good"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in rows])
    assert len(rows) == 300 and right > 0.97


def test_null_empty_and_very_long_texts_have_scores(spark, fitted):
    _, model = fitted
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "word " * 200_000), (5, "x" * 1_000_000)], "doc_id long, text string")
    scores = {r["doc_id"]: r["s"] for r in docs.withColumn("s", Q.quality(docs["text"], model)).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2] == scores[3]


def test_without_labels_of_both_classes(spark):
    docs = spark.createDataFrame(made_up(9), SCHEMA)
    for labels, share in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = Q.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert np.allclose(model.probabilities(pa.array(["a b", None])), share)
    assert Q.fit_quality(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, quality int")).vectors.any() == False


def test_word_vectors_equal_plain_sums(spark):
    texts = ["a b, c", "b a", None, "a"]
    places, signs = Q.index_vectors()
    table = np.zeros((1 << Q.CLASS_BITS, Q.DIMENSIONS))
    for text in texts:
        words = [int(w) for w, _ in Q.word_classes(pa.array([t for t in (text or "").replace(",", " , ").split()])) for w in w]
        for i, word in enumerate(words):
            for other in words[max(0, i - 2):i] + words[i + 1:i + 3]:
                np.add.at(table[word], places[other], signs[other])
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    got = Q.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert np.allclose(got, table, atol=1e-6) and got.any()


def test_pooling_does_not_depend_on_slices(monkeypatch):
    texts = pa.array(["one two, three " * 30, None, "x", "four " * 100])
    vectors = np.random.default_rng(1).normal(size=(1 << Q.CLASS_BITS, Q.DIMENSIONS))
    whole = Q.pooled(texts, vectors)
    monkeypatch.setattr(Q, "SLICE_BYTES", 64)
    assert np.allclose(Q.pooled(texts, vectors), whole, atol=1e-6)
