"""Collocations against counting every phrase in plain Python, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from casebook.llm import collocations as C, words as W

SCHEMA = "doc_id long, text string, lang string, phrase string, hash long, n int"


def plain_counts(rows, longest):
    found, size = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                found.update((lang or "und", " ".join(words[i:i + n])) for i in range(len(words) - n + 1))
    return found, size


def plain_collocations(rows, longest, least, top):
    found, size = plain_counts(rows, longest)
    kept = {(lang, p): a for (lang, p), a in found.items() if a >= least and " " in p}
    out = []
    for (lang, phrase), a in kept.items():
        inside = any(lang == other and f >= a and len(p.split(" ")) > len(phrase.split(" ")) and f" {phrase} " in f" {p} "
                     for (other, p), f in kept.items())
        if inside:
            continue
        words = phrase.split(" ")
        score, k, l, r = min(
            (1000 * a * size[lang] // (l * r), k, l, r) for k in range(1, len(words))
            for l, r in [(found[lang, " ".join(words[:k])], found[lang, " ".join(words[k:])])])
        out.append((lang, phrase, a, l, r, size[lang], score))
    ranked = []
    for lang in sorted(size):
        mine = sorted((x for x in out if x[0] == lang), key=lambda x: (-x[6], -x[2], x[1].encode()))[:top]
        ranked += [(lang, rank, *x[1:]) for rank, x in enumerate(mine, 1)]
    return ranked


def texts():
    rng = random.Random(5)
    vocabulary = ["a", "Be", "cé", "dog", "E", "ﬀ", "z z", "x-y", "ñu", "last"]
    made = []
    for i in range(300):
        words = rng.choices(vocabulary, [9, 7, 5, 4, 3, 2, 2, 1, 1, 1], k=rng.randrange(40))
        if i % 3 == 0:
            words[3:3] = ["New", "york", "city", "hall"]
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for w in words)
        made.append((text.rstrip() if i % 2 else text, ["en", "de", None, "und"][i % 4]))
    return made + [(None, "en"), ("", "fr"), (" .,", "fr"), ("a b " * 3000, "en"), ("word" * 5000, "en"), ("A b", "en")]


@pytest.mark.parametrize("least, slice_bytes", [(1, 1 << 20), (20, 700)])
def test_equal_to_plain_counting(spark, monkeypatch, least, slice_bytes):
    monkeypatch.setattr(C, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(C, "GATHERED", 500)
    rows = texts()
    docs = spark.createDataFrame([(i, t, lang, "x", 1, 2) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = sorted(map(tuple, C.collocations(docs, least=least, top=150).collect()))
    assert got == sorted(plain_collocations(rows, 5, least, 150))
    assert got


def test_no_rows(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.repeat(np.arange(40), 100), rng.integers(1000, 30_000, 20_000)]).astype(np.uint64)
    rng.shuffle(keys)
    summary = C.Summary(len(keys) // 100 + 1)
    for part in np.array_split(keys, 60):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert summary.held <= summary.capacity
    assert summary.lost < 100
    assert set(range(40)) <= set(summary.frequent(100).tolist())
    assert len(summary.frequent(100)) < 200


def test_slices_cover_all_bytes_once():
    texts = ["ab, cd" * 50, None, "", "x" * 500, "e. f"]
    data, offsets = W.text_bytes(pa.array(texts))
    ranges = list(W.slices(data, offsets, C.BREAKS, 64))
    assert ranges[0][0] == 0 and ranges[-1][1] == len(data)
    assert all(a[1] == b[0] and a[0] < a[1] for a, b in zip(ranges, ranges[1:]))
    assert all(stop in offsets or C.BREAKS[data[stop - 1]] for _, stop in ranges)
