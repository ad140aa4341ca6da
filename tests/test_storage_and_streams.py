"""Stored tables replace instead of appending; incremental jobs survive a stop and a
replayed batch; plans stay inside the JVM and push filters into the scan."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from casebook.functions.arith import exact_sum
from casebook.plans import apparel, bank, epidemic, property as property_sales, subscriptions, till
from casebook.session import lasting_folder
from casebook.sources.schemas import LEDGER_ENTRIES
from casebook.sources.store import publish, read_stored, versions, write_table
from tests.conftest import data_dir
from tests.oracle import normalize


def test_publish_twice_replaces(spark):
    path = tempfile.mkdtemp(prefix="casebook-store-") + "/t"
    df = spark.range(5).withColumnRenamed("id", "x")
    publish(df, path, df.schema)
    again = publish(df.where("x < 2"), path, df.schema)
    assert again.count() == 2 and read_stored(spark, path).count() == 2
    assert versions(spark, path) == [0, 1]


def test_batch_version_is_written_once(spark):
    path = tempfile.mkdtemp(prefix="casebook-store-") + "/t"
    write_table(spark.range(3), path, version=7)
    write_table(spark.range(10), path, version=7)
    assert read_stored(spark, path).count() == 3


def deposits(spark, *rows):
    """Ledger rows from (customer, month of 2021, amount)."""
    return spark.createDataFrame([(c, dt.date(2021, m, 5), "deposit", amount, None) for c, m, amount in rows], LEDGER_ENTRIES)


def test_paths_without_a_scheme_follow_the_default_file_system(spark):
    """The session's default file system decides, not the local disk."""
    path = tempfile.mkdtemp(prefix="casebook-store-") + "/t"
    write_table(spark.range(3), path)
    assert versions(spark, path) == versions(spark, f"file://{path}") == [0]


def test_exact_sums_do_not_depend_on_partitions(spark):
    amounts = spark.range(30_000).select((F.rand(3) * 1e12).alias("x")).cache()
    sums = {amounts.repartition(n).agg(exact_sum("x")).first()[0] for n in (1, 3, 7, 16)}
    assert len(sums) == 1


JOBS = [
    apparel.product_totals_job, apparel.segment_leaders_job, apparel.month_report_job, apparel.penetration_job,
    bank.closing_balance_job, bank.customer_profile_job, bank.reallocation_percentiles_job,
    epidemic.vaccination_rate_job, epidemic.location_summary_job, property_sales.address_donors_job,
    subscriptions.plan_snapshot_job, subscriptions.trial_conversion_job, till.branch_month_summary_job,
    till.rating_by_daypart_job, till.line_evaluation_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_stay_in_the_jvm(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in plan, bad


def test_month_filter_reaches_the_scan(spark):
    df = apparel.month_report_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(start_txn_time), GreaterThanOrEqual(start_txn_time" in plan


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.01")
    a = normalize(tuple(r) for r in bank.closing_balance_job(spark, base).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = normalize(tuple(r) for r in bank.closing_balance_job(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_publish_append_adds_a_version_with_all_rows(spark):
    path = tempfile.mkdtemp(prefix="casebook-store-") + "/t"
    df = spark.range(3).withColumnRenamed("id", "x")
    publish(df, path, df.schema)
    out = publish(df.where("x = 0"), path, df.schema, mode="append")
    assert sorted(r.x for r in out.collect()) == [0, 0, 1, 2]
    assert versions(spark, path) == [0, 1]
    assert read_stored(spark, path, version=0).count() == 3


def test_scale_settings_keep_explicit_values(spark):
    from casebook.session import apply_scale_settings
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "64m")
    applied = {}
    try:
        applied = apply_scale_settings(spark)
        assert key not in applied and spark.conf.get(key) == "64m"
    finally:
        for name in applied:
            spark.conf.unset(name)
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


@pytest.mark.parametrize("job, name", [
    (property_sales.sales_clean_job, "sales_clean"),
    (till.receipts_enrich_job, "till_enriched"),
    (epidemic.vaccination_publish_job, "people_vaccinated"),
    (bank.typed_load_job, "ledger_load/ledger"),
    (subscriptions.events_load_job, "plan_events_load/plan_events"),
])
def test_a_rerun_replaces_the_stored_table(spark, job, name):
    folder = data_dir("sf0.001")
    first, again = job(spark, folder), job(spark, folder)
    assert again.exceptAll(first).isEmpty() and again.count() == first.count()
    top, _, table = name.partition("/")
    path = f"{lasting_folder(spark, top, folder)}/{table}".rstrip("/")
    assert len(versions(spark, path)) == 2
    assert read_stored(spark, path).count() == first.count()
