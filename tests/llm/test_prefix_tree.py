"""The tree of shared beginnings against one built turn by turn in plain Python, on made-up chat
turns."""

import hashlib
import random

import numpy as np
import pytest

from casebook.llm import prefix_tree as P

SCHEMA = "conv_id long, turn long, role string, text string, size long, x string, depth int"


def plain_tree(rows):
    turns = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, ends = {}, {}
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
        ends.setdefault(tuple(path), []).append(str(c))
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def subtree(node):
        below = [subtree(n) for n in children.get(node, ())]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children.get(n, ())), *subtree(n),
                   hashlib.sha256(",".join(ends.get(n, ())).encode()).hexdigest()) for n, m in members.items())


def conversations():
    rng = random.Random(8)
    rows = []
    for c in rng.sample(range(3000), 120):
        for turn in range(rng.randrange(1, 9)):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", f"né {rng.randrange(2)}" * (turn + 1)))
    for c in range(5000, 5040):  # copies of one long conversation, two of which end early
        rows += [(c, t * 3, "user", f"step {t}") for t in range(30 if c % 20 else 11)]
    rows += [(7000, None, None, None), (7000, 5, "user", "né 0"), (7001, None, "", ""), (None, 1, "user", "né 0"),
             (7002, 1, "a", "bc"), (7003, 1, "ab", "c"), (7004, 1, "user", "same"), (7004, 1, "user", "same")]
    return [(*r, 1, "x", 2) for r in rows]


@pytest.mark.parametrize("block, ids_bits, shard_rows", [(1024, 10, 400_000), (4, 3, 300)])
def test_equal_to_plain_tree(spark, monkeypatch, block, ids_bits, shard_rows):
    monkeypatch.setattr(P, "BLOCK", block)
    monkeypatch.setattr(P, "IDS_BITS", ids_bits)
    monkeypatch.setattr(P, "SHARD_ROWS", shard_rows)
    rows = conversations()
    got = P.conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == plain_tree(rows)


def test_conversation_without_turns_and_no_rows(spark):
    turns = P.turn_marks(spark.createDataFrame([(2, 1, "user", "hi", 1, "x", 2)], SCHEMA))
    rows = P.prefix_tree(turns, spark.createDataFrame([(2,), (1,), (1,)], "conv_id long")).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"]) for r in sorted(rows)] == [(1, 0, 2), (2, 1, 1)]
    assert {r["depth"]: r["ends_sha256"] for r in rows} == {d: hashlib.sha256(t).hexdigest() for d, t in ((0, b"1"), (1, b"2"))}
    assert P.conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_minimal_and_tell_strangers_apart():
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, 2**63, (2, 5000), dtype=np.uint64)
    slots = P.Slots(x, y)
    assert sorted(slots.of(x, y)) == list(range(5000))
    assert (slots.of(x, y + np.uint64(1)) == -1).all()
