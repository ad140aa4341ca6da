"""Corpus operators against plain versions of the same definitions, on small made-up rows
with NULLs, empty texts, repeated rows and clashing column names."""

import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer, models, pre_tokenizers

from casebook.llm import (
    decontamination, fuzzy_lines, mixing, near_copies, personal_data, repeated_passages, token_counts, token_store, toxicity,
    vector_search,
)
from casebook.llm.storage import forget

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sal", "vor", "dip") for c in ("a", "o", "in", "es")]
SCHEMA = "doc_id long, text string, lang string, source string, tokens string, score int, fingerprint string"


def prose(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words)) + "."


def table(spark, texts):
    """Documents numbered from 1 (a pair gives its own id), with columns named like results."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else None, f"s{(i or 0) % 3}", "x", 1, "y") for i, t in pairs], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [prose(1), prose(1), prose(2), "", None, (None, prose(3)), (3, prose(2)), "short", "word " * 20_000])


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark, odd):
    near = [prose(9, 400).replace("kaa", "loa", n) for n in range(6)]
    docs = odd.union(table(spark, [(100 + i, t) for i, t in enumerate(near)]))
    rows = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    group = {f: {f} for _, f in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    least = lambda f: min((i for i, g in rows if g in group[f] and i is not None), default=None)
    want = sorted(((i, f"{f:016x}", least(f)) for i, f in rows), key=str)
    assert sorted(map(tuple, near_copies.near_copy_groups(docs).collect()), key=str) == want
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for i, _, c in want if i is not None}) and None in ids


def test_fingerprint_links_across_shards(spark):
    base = np.random.default_rng(5).integers(0, 2**63, 6000)
    values = np.unique(np.concatenate((base, base[:500] ^ 7, base[500:900] ^ (1 << 40 | 1))))
    links = near_copies.fingerprint_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long")).collect()
    want = {frozenset((int(a), int(a ^ m))) for a, m in [*((a, 7) for a in base[:500]), *((a, 1 << 40 | 1) for a in base[500:900])]}
    assert want <= {frozenset((r["a"], r["b"])) for r in links}
    assert all((r["a"] ^ r["b"]).bit_count() <= 3 for r in links)


def test_near_copies_keep_every_text_under_a_shared_id(spark):
    """Id 5 holds a copy of document 1, a text that document 7 repeats, and a text of its own."""
    a, b, c = prose(21), prose(22), prose(23)
    docs = table(spark, [(1, a), (5, a), (5, b), (5, b), (5, c), (7, b), (8, prose(24)), (None, a)])
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect())) == sorted([(0, a), (1, a), (5, b), (5, c), (8, prose(24))])


def test_token_store_of_a_large_vocabulary(spark, tmp_path):
    words = Tokenizer(models.WordLevel({f"w{n}": n for n in range(70_000)}, unk_token="w0"))
    words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    words.save(str(tmp_path / "words.json"))
    store = str(tmp_path / "store")
    token_store.write_token_store(table(spark, ["w69999 w3", None]), store, str(tmp_path / "words.json"))
    assert token_store.read_documents(spark, store, [1, 2]) == {1: [69_999, 3, 2], 2: [2]}
    assert [r["n_tokens"] for r in token_store.token_index(spark, store).orderBy("doc_id").collect()] == [3, 1]


def test_token_store_round_trip(spark, odd, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    strange = table(spark, [(50, "İstanbul. ŒUVRE, Straße!? it's 3.5\x1cx <|endoftext|>b"), (51, "ered*** x ́y z")])
    docs = odd.union(strange)
    rows = sorted(((r["doc_id"] or -1, r["text"] or "") for r in docs.collect()))
    store = str(tmp_path / "store")
    token_store.write_token_store(docs, store, path, by_word=True)
    start, want = 0, []
    for doc_id, text in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [token_store.END_ID]
        want.append((None if doc_id == -1 else doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.token_index(spark, store).collect()), key=lambda r: r[1]) == want
    found = token_store.read_documents(spark, store, [50, 8, 999])
    assert found == {50: tokenizer.encode(strange.first()["text"], add_special_tokens=False).ids + [2],
                     8: tokenizer.encode("short", add_special_tokens=False).ids + [2]}


def test_words_are_encoded_once(monkeypatch):
    """The tokenizer gets each distinct word once, whatever its case and punctuation, and none
    that an earlier task of the same process met; the ids stay those of the whole texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    given = []

    class Watched:
        def __init__(self, tokenizer):
            vars(self)["tokenizer"] = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def __setattr__(self, name, value):
            setattr(self.tokenizer, name, value)

        def encode_batch_fast(self, texts, **options):
            given.extend(word for text in texts for word in text.split() if word.isalpha())
            return self.tokenizer.encode_batch_fast(texts, **options)

    class Source:
        from_str = staticmethod(lambda definition: Watched(Tokenizer.from_str(definition)))

        def __new__(cls, model):
            return Watched(Tokenizer(model))

    monkeypatch.setattr(token_store, "Tokenizer", Source)
    forget()
    words = [f"{a}{b}{c}" for a in WORDS for b in WORDS for c in WORDS]
    texts = [" ".join(words), " ".join(w.title() + "," for w in words), None, "Straße, ŒUVRE! it's 3.5"]
    want = [np.array(e.ids, "<u2").tobytes() for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert list(token_store.encoder(path, True, None)(texts)) == want
    assert len(given) == len(set(given)) >= len(words)
    given.clear()
    assert list(token_store.encoder(path, True, None)(texts[:2])) == want[:2]
    assert not given
    forget()


def test_empty_tables(spark, odd):
    none = odd.where("false")
    assert near_copies.near_copy_groups(none).count() == 0
    assert token_store.token_index_of(none).count() == 0
    assert fuzzy_lines.repeated_lines(none).count() == 0
    assert repeated_passages.repeated_passages(none).count() == 0
    assert mixing.mixed(none).count() == 0
    assert decontamination.contaminated(none, spark.createDataFrame([], "item_id int, text string")).count() == 0
    assert toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).probability(0) < 0.5


def test_token_counts_match_the_library():
    vocabulary = {"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁a": -2.0, "ba": -2.0, "▁ab": -3.0, "aba": -3.0}
    tokenizer = Tokenizer(models.Unigram([("<unk>", -3.0), *((f"<0x{b:02X}>", -3.0) for b in range(256)), *vocabulary.items()], unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    counter, draw = token_counts.TokenCounter(vocabulary), random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices("abc \né", k=draw.randint(0, 12)))
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text
    assert counter.count(None) == 0


# The personal data below is made up.
@pytest.mark.parametrize("text, finds", [
    ("mail jo.e@x-y.example.org, 10.0.0.256 or 10.0.0.1.7", [("email", "jo.e@x-y.example.org", False), ("ip", "10.0.0.1", False)]),
    ("card 4111 1111-1111 1111, call +1 (555) 010-9999.", [("card", "4111 1111-1111 1111", False), ("phone", "+1 (555) 010-9999", False)]),
    ("jo dot e at example dot com", [("email", "jo dot e at example dot com", True)]),
    ("jo (at) example [dot] com", [("email", "jo (at) example [dot] com", True)]),
    ("ｊｏ＠ｅ．ｃｏｍ", [("email", "ｊｏ＠ｅ．ｃｏｍ", True)]),
    ("plus one five five five zero one zero nine nine nine nine", [("phone", "plus one five five five zero one zero nine nine nine nine", True)]),
    ("call plus 49 30 12345678", [("phone", "plus 49 30 12345678", True)]),
    ("llame +34 uno 2345 6789", [("phone", "+34 uno 2345 6789", True)]),
    ("10.0.0.un", [("ip", "10.0.0.un", True)]),
    ("jo (@) example.com", [("email", "jo (@) example.com", True)]),
    ("jo@example (.) com", [("email", "jo@example (.) com", True)]),
    ("j\u00ado\u00ad@\u00adexample.com", [("email", "j\u00ado\u00ad@\u00adexample.com", True)]),
    *((f"+49 {word} 30 1234567", [("phone", f"+49 {word} 30 1234567", True)]) for word in ("eight", "ocho", "huit", "acht", "fünf")),
    ("We met at one dot, at example.com.", []), ("", []), (None, []),
])
def test_personal_data(text, finds):
    assert [(f["kind"], text[f["start"]:f["end"]], f["disguised"]) for f in personal_data.find_personal_data(text)] == finds


def test_repeated_passages(spark, odd):
    shared = prose(77, 70)
    docs = table(spark, [(10, prose(11) + " " + shared), (11, prose(12, 33) + " " + shared + " " + prose(13)), (12, prose(14)), (None, shared), (13, None)])
    (found,) = repeated_passages.repeated_passages(docs).collect()
    first, text = (docs.where(f"doc_id = {i}").first()["text"] for i in (10, 11))
    assert (found["doc_id"], found["first_doc_id"]) == (11, 10)
    passage = text[found["start"]:found["end"]]
    assert passage == ". " + shared and first[found["first_start"]:].startswith(passage) and found["words"] == 70


def test_short_repeats_are_found_to_their_ends(spark):
    """Each text is made up of words of its own but for one passage, which stands in two texts."""
    draw, texts, shared = random.Random(4), [], {}
    own = lambda k: " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 8))) for _ in range(k))
    for n in range(300):
        passage = own(20 + n % 31)
        for doc_id in (2 * n, 2 * n + 1):
            texts.append((doc_id, f"{own(40)} {passage} {own(40)}"))
        shared[2 * n + 1] = passage
    docs, found = dict(texts), {}
    for r in repeated_passages.repeated_passages(table(spark, texts)).collect():
        assert r["first_doc_id"] == r["doc_id"] - 1
        found[r["doc_id"]] = docs[r["doc_id"]][r["start"]:r["end"]]
        assert docs[r["first_doc_id"]][r["first_start"]:].startswith(found[r["doc_id"]])
    assert all(shared[i] in text for i, text in found.items())
    assert len(found) >= 0.9 * len(shared)


def test_repeated_passages_of_odd_rows(spark, odd):
    found = {(r["doc_id"], r["first_doc_id"]): r for r in repeated_passages.repeated_passages(odd).collect()}
    assert (found[2, 1]["start"], found[2, 1]["end"]) == (0, len(prose(1)))  # a whole copy
    assert (9, 9) in found  # a text that repeats itself


def test_fuzzy_lines(spark):
    line = prose(5, 200)
    near = line.replace("a ", "a, ", 3).replace(".", " 7").upper()[:-2] + "."
    edited = line[:-4] + "x."
    docs = table(spark, [line + "\n\n" + prose(6), near + "\n" + edited, None, ""])
    found = {(r["doc_id"], r["line_no"], r["first_doc_id"], r["first_line_no"]) for r in fuzzy_lines.repeated_lines(docs).collect()}
    assert found == {(2, 0, 1, 0), (2, 1, 1, 0)}


@pytest.mark.parametrize("words", [5, 10, 20, 50])
def test_similar_lines_are_found(spark, words):
    draw = random.Random(words)
    vocabulary = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(5000)]
    pairs = []
    while len(pairs) < 200:
        line = draw.choices(vocabulary, k=words)
        other = list(line)
        for _ in range(draw.randint(1, max(1, words // 6))):
            place = draw.randrange(len(other))
            other[place:place + draw.randint(0, 1)] = draw.choices(vocabulary, k=draw.randint(0, 1))
        line, other = " ".join(line), " ".join(other)
        if line != other and fuzzy_lines.similar(line.encode(), other.encode()):
            pairs.append((line, other))
    found = fuzzy_lines.repeated_lines(table(spark, [line for pair in pairs for line in pair])).collect()
    assert all(r["first_doc_id"] == r["doc_id"] - 1 and r["doc_id"] % 2 == 0 for r in found)
    assert len(found) >= 0.9 * len(pairs)


def test_lines_of_one_large_group_are_compared_in_tiles(spark, monkeypatch):
    docs = table(spark, [prose(1) + f" {word}" for word in "amber birch cedar daisy ebony fern grass holly iris".split()] + [prose(2)])
    whole = fuzzy_lines.repeated_lines(docs).collect()
    monkeypatch.setattr(fuzzy_lines, "TASK_ROWS", 3)
    monkeypatch.setattr(fuzzy_lines, "TILE_ROWS", 2)
    assert sorted(whole) == sorted(fuzzy_lines.repeated_lines(docs).collect())
    assert {(r["doc_id"], r["first_doc_id"]) for r in whole} == {(n, 1) for n in range(2, 10)}


def test_line_fingerprints_are_majority_votes():
    lines = [b"a", b"ab cd", b"x" * 5000 + b" yy", " ".join(f"word{i % 7}" for i in range(1000)).encode(),
             " ".join(f"number{i}" for i in range(511)).encode(), "é ünïc".encode(), *(prose(n, n).encode() for n in range(1, 30))]
    for line, found in zip(lines, fuzzy_lines._hashes(lines)[0].tolist()):
        words = [w for w in line.split() if len(w) > 3] or line.split()
        hashes = [int(fuzzy_lines._word_hashes(np.frombuffer(w, np.uint8), np.array([0]))[0]) for w in words]
        assert found == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_edit_distance():
    def table_distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    draw = random.Random(2)
    for _ in range(1000):
        a, b = (bytes(draw.choices(b"abc", k=draw.randint(0, 9))) for _ in range(2))
        assert fuzzy_lines.edit_distance(a, b) == table_distance(a, b)


def test_many_pairs_of_lines_are_compared_together():
    draw = random.Random(4)
    pairs = []
    for n in range(600):
        line = prose(n, draw.choice((1, 3, 20, 60))).encode()
        other = bytearray(line)
        for _ in range(draw.randint(0, len(line) * 2 // 5)):
            place = draw.randrange(len(other) + 1)
            other[place:place + draw.randint(0, 1)] = draw.choices(b"abc ", k=draw.randint(0, 1))
        pairs.append((line, bytes(other)))
    want = [fuzzy_lines.edit_distance(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9 for a, b in pairs]
    assert 100 < sum(want) < 500
    assert fuzzy_lines._similar_pairs(*map(list, zip(*pairs))).tolist() == want


def test_lines_with_few_other_words_need_no_edit_table(monkeypatch):
    def table(*_):
        raise AssertionError("filled an edit table")

    draw = random.Random(7)
    lines, others = [], []
    for n in range(100):
        words = prose(n, 60).split()
        other = list(words)
        del other[draw.randrange(20)]
        other.insert(draw.randrange(20, 40), "added")
        other[draw.randrange(40, 50)] = "replaced"
        lines.append(" ".join(words).encode())
        others.append(" ".join(other).encode())
    monkeypatch.setattr(fuzzy_lines, "_within", table)
    monkeypatch.setattr(fuzzy_lines, "edit_distance", table)
    assert fuzzy_lines._similar_pairs(lines, others).all()


def test_edits_by_words_are_never_fewer_than_the_edit_distance():
    draw = random.Random(8)
    for _ in range(3000):
        a, b = (b" ".join(draw.choices([b"a", b"bc", b"abc", b"cab"], k=draw.randint(1, 9))) for _ in range(2))
        assert not fuzzy_lines._few_words_differ(a, b, fuzzy_lines.edit_distance(a, b) - 1)


def test_near_members_of_small_and_large_groups():
    draw = np.random.default_rng(9)
    rows = pd.DataFrame({"shared": draw.permutation(np.repeat(np.arange(40), np.arange(1, 41)))})
    rows["number"], rows["line"] = 0, draw.integers(0, 300, len(rows))
    rows["simhash"] = draw.choice(draw.integers(-2**63, 2**63 - 1, 12), len(rows))
    rows["is_home"], rows["is_visitor"] = draw.random(len(rows)) < 0.5, draw.random(len(rows)) < 0.5
    want = set()
    for a in rows[rows["is_home"]].itertuples():
        others = rows[rows["is_visitor"] & (rows["shared"] == a.shared) & (rows["line"] != a.line)]
        if any(((a.simhash ^ b) & 2**64 - 1).bit_count() <= fuzzy_lines.MAX_BITS for b in others["simhash"].tolist()):
            want.add((a.shared, a.line, a.simhash))
    found = fuzzy_lines._near_members(rows)
    assert 0 < len(want) < rows["is_home"].sum()
    assert set(found[["shared", "line", "simhash"]].itertuples(index=False, name=None)) == want


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 16))
    vectors[10:60] = vectors[10]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    stored = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(stored, stored.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for i in range(0, 3000, 20):
        scores = (vectors * vectors[i]).sum(1)
        want = [j for j in np.lexsort((np.arange(3000), -scores)) if j != i][:20]
        hits += len({j for j, _ in found[i]} & set(want))
        assert all(s == pytest.approx(scores[j], abs=1e-12) for j, s in found[i])
    assert set(found) == set(range(0, 3000, 20)) and hits >= 0.9 * 20 * len(found)
    assert [j for j, _ in found[20]][:5] == [10, 11, 12, 13, 14]


def test_nearest_vectors_in_parts_of_a_list(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PART_ROWS", 60)
    monkeypatch.setattr(vector_search, "PART_QUERIES", 7)
    vectors = np.random.default_rng(8).normal(size=(300, 8))
    vectors[5:100] = vectors[5]  # more ties than neighbours
    stored = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(stored, stored.where("vec_id % 5 = 0")).orderBy("query_id", "rank").collect()
    scores = [(vectors * vectors[i]).sum(1) for i in range(300)]
    assert [(r["query_id"], r["vec_id"]) for r in found] == [
        (i, j) for i in range(0, 300, 5) for j in [j for j in np.lexsort((np.arange(300), -scores[i])) if j != i][:20]]


def test_nearest_vectors_over_hundreds_of_lists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 50)
    vectors = np.random.default_rng(6).normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pd.DataFrame({"vec_id": range(len(vectors)), "embedding": list(vectors)}).to_parquet(tmp_path / "vectors.parquet")
    stored = spark.read.parquet(str(tmp_path / "vectors.parquet"))
    found = {(r["query_id"], r["vec_id"]) for r in vector_search.nearest(stored, stored.where("vec_id % 50 = 0")).collect()}
    asked = np.arange(0, len(vectors), 50)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -1
    want = {(int(q), int(i)) for q, near in zip(asked, np.argsort(-scores, 1)[:, :20]) for i in near}
    assert len(found & want) >= 0.95 * len(want)


def test_contaminated_documents(spark):
    question = "Tom has 3 apples and gives 3 apples to Mary, so how many apples are left after 5 days?"
    benchmark = spark.createDataFrame([(1, question), (2, "too short"), (3, None), (4, question)], "item_id int, text string")
    other = question.replace("3", "7").replace("Tom", "Jim").replace("Mary", "Anna").replace("days", "weeks")
    docs = table(spark, ["Intro here. " + other + " The end.", other.replace("7", "8", 1), prose(1), "", None, (None, question), question.lower()])
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, benchmark).orderBy("doc_id").collect()] == [(1, 1), (7, 1)]
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and 1 not in [r["doc_id"] for r in kept.collect()]


def test_contaminated_whatever_the_case_of_names(spark):
    question = "Natalia sold 48 clips to Ben in April. Natalia then sold half as many clips to Omar, so how many clips did she sell?"
    benchmark = spark.createDataFrame([(1, question)], "item_id int, text string")
    other = question.replace("Natalia", "Ines").replace("Ben", "Leo").replace("Omar", "Kim")
    docs = table(spark, [question.upper(), other, other.lower(), "Well, " + other.replace(". Ines", ". Kim")])
    assert sorted(r["doc_id"] for r in decontamination.contaminated(docs, benchmark).collect()) == [1, 2, 3]


def test_contaminated_with_equal_new_values(spark):
    question = "A teacher buys 3 pens and 5 cups for the class, so how much change does the shop give back?"
    benchmark = spark.createDataFrame([(1, question)], "item_id int, text string")
    docs = table(spark, [question.replace("3", "4").replace("5", "4")])
    assert [r["doc_id"] for r in decontamination.contaminated(docs, benchmark).collect()] == [1]


def test_mix_reaches_its_targets(spark):
    docs = spark.createDataFrame([(i, prose(i, 20), "en" if i % 4 else "de", "big" if i % 3 else None) for i in range(6000)],
                                 "doc_id long, text string, lang string, source string")
    targets = {"lang": {"en": 0.5, "de": 0.5}, "source": {"big": 1.0}}
    sample = mixing.mixed(docs, targets).groupBy("source", "lang").sum("tokens").collect()
    totals = {r["lang"]: r["sum(tokens)"] for r in sample if r["source"] == "big"}
    assert len(sample) == 2 and totals["en"] / totals["de"] == pytest.approx(1, abs=0.15)


def test_scarce_categories_do_not_shrink_the_mix(spark, caplog):
    cells = [("a", "en", "prose", 60_000_000), ("b", "en", "prose", 40_000_000), ("a", "xx", "prose", 100)]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    found = {(r["source"], r["lang"]): r["probability"] for r in mixing.rake(cells).collect()}
    assert found["a", "xx"] == pytest.approx(1) and found["a", "en"] > 0.8 and found["b", "en"] > 0.9
    assert "lang 'xx'" in caplog.text and "lang 'en'" not in caplog.text
    half = mixing.rake(cells, budget=50_000_000)
    assert half.selectExpr("sum(tokens * probability)").first()[0] == pytest.approx(50_000_000, rel=0.01)


def test_maximal_segments():
    def plain(scores, start, end):
        best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(start, end) for j in range(i + 1, end + 1)), default=None)
        if not best or best[0] <= 0:
            return []
        return plain(scores, start, best[3]) + [best[0]] + plain(scores, best[4], end)

    draw = random.Random(4)
    for _ in range(500):
        hits = [(i, draw.choice([0.25, 0.5, 1.0, 2.0, -0.5])) for i in range(12) if draw.random() < 0.5]
        scores = [dict(hits).get(i, -0.25) for i in range(12)]
        assert [s for *_, s in toxicity.maximal_segments(hits, 0.25)] == pytest.approx(plain(scores, 0, 12))


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_job(spark, folder).join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    assert sum(r["predicted"] == r["toxic"] for r in rows) >= 0.97 * len(rows)
