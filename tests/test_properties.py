"""Properties of the operators over generated small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casebook.operators import extreme_rows, fill_from_group, keep_first_by, running_total

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
values = st.one_of(st.none(), st.integers(-5, 5))
rows = st.lists(st.tuples(keys, values), min_size=0, max_size=25)


def frame(spark, data):
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(data)], "id long, k string, v int")


@SETTINGS
@given(rows)
def test_fill_is_idempotent_and_only_fills_nulls(spark, data):
    df = frame(spark, data).withColumn("v", F.col("v").cast("string"))
    once = fill_from_group(df, ["k"], "v")
    twice = fill_from_group(once, ["k"], "v")
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    before = {r.id: r.v for r in df.collect()}
    for r in once.collect():
        if before[r.id] is not None:
            assert r.v == before[r.id]


@SETTINGS
@given(rows)
def test_keep_first_by_leaves_one_row_per_key_with_lowest_id(spark, data):
    df = frame(spark, data)
    kept = keep_first_by(df, ["k", "v"], "id").collect()
    expected = {}
    for i, (k, v) in enumerate(data):
        expected.setdefault((k, v), i)
    assert sorted(r.id for r in kept) == sorted(expected.values())


@SETTINGS
@given(rows)
def test_running_total_ends_at_the_sum(spark, data):
    df = frame(spark, data)
    out = running_total(df, ["k"], ["id"], "v", "t", frame="rows")
    last = {}
    for r in out.orderBy("id").collect():
        last[r.k] = r.t
    sums = {}
    for k, v in data:
        if v is not None:
            sums[k] = sums.get(k, 0) + v
    for k in {k for k, _ in data}:
        assert last[k] == sums.get(k)


@SETTINGS
@given(rows)
def test_extreme_rows_matches_brute_force(spark, data):
    df = frame(spark, data)
    got = sorted(r.id for r in extreme_rows(df, "v", by=["k"]).collect())
    best = {}
    for k, v in data:
        if v is not None:
            best[k] = max(best.get(k, v), v)
    want = sorted(i for i, (k, v) in enumerate(data) if v is not None and v == best[k])
    assert got == want
    got_window = sorted(r.id for r in extreme_rows(df, "v", by=["k"], aggregated=True).collect())
    assert got_window == want


@SETTINGS
@given(rows)
def test_share_of_total_modes_agree(spark, data):
    from casebook.operators import share_of_total
    per = frame(spark, data).groupBy("k").agg(F.sum("v").alias("v")).withColumn("g", F.lit("all"))
    joined = sorted((tuple(r) for r in share_of_total(per, "v", by=["g"], name="p").collect()), key=repr)
    window = sorted((tuple(r) for r in share_of_total(per, "v", by=["g"], name="p", aggregated=True).collect()),
                    key=repr)
    assert joined == window
