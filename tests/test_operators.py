"""Operators on small hand-made rows, including the awkward ones (ties, NULL keys,
missing parts, cycles)."""

import datetime as dt

from pyspark.sql import functions as F
from casebook.operators import (
    band, extreme_rows, fill_from_group, keep_first_by, nearest_to_anchor, percentiles, recode, running_total,
    split_first, split_from_right, top_k, tree_paths,
)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_extreme_rows_keeps_ties_within_group_only(spark):
    df = spark.createDataFrame(
        [("a", "x", 5), ("a", "y", 5), ("a", "z", 3), ("b", "u", 3), (None, "n", 1), (None, "m", None)],
        "g string, item string, v int")
    out = extreme_rows(df, "v", by=["g"], extreme_name="best")
    assert rows(out, "g", "item", "best") == sorted([("a", "x", 5), ("a", "y", 5), ("b", "u", 3), (None, "n", 1)],
                                                     key=repr)


def test_extreme_rows_global_and_rounding(spark):
    df = spark.createDataFrame([("p", 0.1 + 0.2), ("q", 0.3), ("r", 0.2)], "k string, v double")
    assert rows(extreme_rows(df, "v", round_to=4), "k") == [("p",), ("q",)]
    assert rows(extreme_rows(df, "v", largest=False), "k") == [("r",)]


def test_top_k_cuts_at_k_with_rank(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, v int")
    out = top_k(df, [F.col("v").desc(), F.col("id").asc()], 3, rank_name="rk")
    assert [tuple(r) for r in out.orderBy("rk").collect()] == [(2, 2, 1), (5, 2, 2), (8, 2, 3)]
    per = top_k(df, [F.col("id").desc()], 1, by=["v"])
    assert rows(per, "v", "id") == [(0, 9), (1, 7), (2, 8)]


def test_fill_from_group_takes_smallest_donor_and_skips_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "p1", None), (2, "p1", "B st"), (3, "p1", "A st"), (4, "p2", None), (5, None, None), (6, None, "C st")],
        "id int, parcel string, addr string")
    out = fill_from_group(df, ["parcel"], "addr")
    assert rows(out, "id", "addr") == sorted(
        [(1, "A st"), (2, "B st"), (3, "A st"), (4, None), (5, None), (6, "C st")], key=repr)
    # Filling again changes nothing.
    assert rows(fill_from_group(out, ["parcel"], "addr"), "id", "addr") == rows(out, "id", "addr")


def test_split_first_and_from_right(spark):
    df = spark.createDataFrame([("1 Main St, Town",), ("No comma",), ("a, b, c",), (None,)], "s string")
    out = split_first(df, "s", ",", ("street", "city"))
    assert rows(out, "street", "city") == sorted(
        [("1 Main St", " Town"), ("No comma", None), ("a", " b, c"), (None, None)], key=repr)
    df2 = spark.createDataFrame([("a.b.c",), ("c",), ("w.x.y.z",), ("v.w.x.y.z",), ("a..c",)], "s string")
    out2 = split_from_right(df2, "s", ["."], ["x1", "x2", "x3"], max_parts=4)
    assert rows(out2, "s", "x1", "x2", "x3") == sorted([
        ("a.b.c", "a", "b", "c"), ("c", None, None, "c"), ("w.x.y.z", "x", "y", "z"),
        ("v.w.x.y.z", None, None, None), ("a..c", "a", "", "c")], key=repr)


def test_recode_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Y",), ("y ",), ("N",), (" Yes",), ("no",), (None,)], "f string")
    out = recode(df, "f", {"y": "Yes", "n": "No"})
    assert sorted(r.f or "" for r in out.collect()) == sorted(["Yes", "Yes", "No", " Yes", "no", ""])


def test_keep_first_by_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame([(3, "a", None), (1, "a", None), (2, "b", 1), (4, "b", 1), (5, "b", 2)],
                               "id int, k1 string, k2 int")
    assert rows(keep_first_by(df, ["k1", "k2"], "id"), "id") == [(1,), (2,), (5,)]


def test_running_total_rows_and_range_frames(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 2, 5), (1, 2, 1), (2, 1, 7)], "c int, m int, v int")
    out = running_total(df, ["c"], ["m", "v"], "v", "rows_total", frame="rows")
    out = running_total(out, ["c"], ["m"], "v", "month_total", frame="range")
    assert rows(out, "c", "m", "v", "rows_total", "month_total") == sorted(
        [(1, 1, 10, 10, 10), (1, 2, 1, 11, 16), (1, 2, 5, 16, 16), (2, 1, 7, 7, 7)], key=repr)
    # The last running total of each entity is its plain sum.
    last = out.groupBy("c").agg(F.max("rows_total").alias("t"), F.sum("v").alias("s")).collect()
    assert all(r.t == r.s for r in last)


def test_nearest_to_anchor_is_strict_and_keeps_ties(spark):
    ev = spark.createDataFrame([("A", dt.date(2021, 1, d), p) for d, p in [(1, "x"), (7, "y"), (10, "z"), (10, "w")]],
                               "k string, d date, p string")
    anchors = spark.createDataFrame([("A", dt.date(2021, 1, 7))], "k string, a date")
    after = nearest_to_anchor(ev, anchors, ["k"], "d", "a", "after")
    before = nearest_to_anchor(ev, anchors, ["k"], "d", "a", "before")
    assert rows(after, "p") == [("w",), ("z",)]
    assert rows(before, "p") == [("x",)]


def test_percentiles_interpolate_and_skip_nulls(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, None]], "v int")
    r = percentiles(df, "v", [0.25, 0.5, 0.95], ["p25", "p50", "p95"]).first()
    assert (r.p25, r.p50) == (1.75, 2.5) and abs(r.p95 - 3.85) < 1e-9


def test_band_first_match_and_default(spark):
    df = spark.createDataFrame([(-1,), (0,), (30,), (31,), (400,)], "d int")
    out = df.select(band(F.col("d"), [("0-30", 0, 30), ("30-60", 31, 60)], "other").alias("b"))
    assert [r.b for r in out.collect()] == ["other", "0-30", "0-30", "30-60", "other"]


def test_tree_paths_roots_depth_cycles_and_orphans(spark):
    nodes = spark.createDataFrame(
        [(1, None, "Root", "Category"), (2, 1, "Mid", "Segment"), (3, 2, "Leaf", "Style"),
         (4, 99, "Orphan", "Style"), (5, 6, "C1", "Style"), (6, 5, "C2", "Style")],
        "id int, parent_id int, level_text string, level_name string")
    out = tree_paths(nodes)
    assert rows(out, "id", "root_id", "depth", "path", "leaf") == sorted([
        (1, 1, 0, "Root", False), (2, 1, 1, "Root > Mid", False), (3, 1, 2, "Root > Mid > Leaf", True),
        (4, 4, 0, "Orphan", True), (5, None, None, None, False), (6, None, None, None, False)], key=repr)


def test_tree_paths_depth_limit(spark):
    chain = [(0, None, "n0", "L")] + [(i, i - 1, f"n{i}", "L") for i in range(1, 103)]
    out = tree_paths(spark.createDataFrame(chain, "id int, parent_id int, level_text string, level_name string"))
    got = {r.id: r.depth for r in out.collect()}
    assert got[100] == 100 and got[101] is None and got[102] is None
