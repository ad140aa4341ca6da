"""Monthly figures on hand-made rows, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from casebook.plans import bank_months as B, subscription_months as S
from casebook.plans.subscriptions import CHURN
from casebook.sources.store import versions

D = dt.date
TRIAL, BASIC, PRO, ANNUAL = 0, 1, 2, 3


def ledger(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount int")


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_statement_fills_idle_months_and_skips_missing_amounts(spark):
    entries = ledger(spark, [
        (1, D(2021, 11, 3), "Deposit ", 100), (1, D(2021, 11, 9), "purchase", 30), (1, D(2021, 11, 9), "purchase", 30),
        (1, D(2022, 2, 1), "withdrawl", 70), (1, D(2022, 2, 2), "deposit", None),
        (2, D(2022, 2, 28), "PURCHASE", 5)])
    got = rows_of(B.monthly_statements(entries), *B.monthly_statements(entries).columns)
    assert got == [
        (1, D(2021, 11, 1), 0, 100, 60, 0, 1, 2, 0, 40),
        (1, D(2021, 12, 1), 40, 0, 0, 0, 0, 0, 0, 40),
        (1, D(2022, 1, 1), 40, 0, 0, 0, 0, 0, 0, 40),
        (1, D(2022, 2, 1), 40, 0, 0, 70, 1, 0, 1, -30),
        (2, D(2022, 2, 1), 0, 0, 5, 0, 0, 1, 0, -5)]


def test_node_holdings_with_overlaps_and_customers_without_transactions(spark):
    nodes = spark.createDataFrame([
        # Overlapping: the allocation that began last counts, then the lowest region and node.
        (1, 1, 1, D(2020, 1, 1), D(9999, 12, 31)), (1, 1, 2, D(2021, 2, 10), D(2021, 3, 30)), (1, 1, 3, D(2021, 2, 10), D(2021, 2, 28)),
        # No transactions at all; leaves before the last month's end.
        (2, 1, 1, D(2021, 2, 28), D(2021, 3, 30)),
        # Never there at a month's end.
        (3, 2, 5, D(2021, 2, 1), D(2021, 2, 27)),
        # A region without a name.
        (4, 9, 4, D(2021, 3, 31), D(2021, 3, 31))],
        "customer_id long, region_id int, node_id int, start_date date, end_date date")
    regions = spark.createDataFrame([(1, "North"), (2, "South")], "region_id int, region_name string")
    entries = ledger(spark, [(1, D(2021, 1, 15), "deposit", 50), (1, D(2021, 3, 31), "purchase", 80), (4, D(2021, 1, 2), "deposit", 7),
                             (5, D(2021, 2, 2), "deposit", 1000)])
    got = B.node_holdings(nodes, regions, entries)
    assert rows_of(got, *got.columns) == [
        (D(2021, 1, 31), 1, 1, "North", 1, 0, 50),
        (D(2021, 2, 28), 1, 1, "North", 1, 0, 0),
        (D(2021, 2, 28), 1, 2, "North", 1, 0, 50),
        (D(2021, 3, 31), 1, 1, "North", 1, 1, -30),
        (D(2021, 3, 31), 9, 4, None, 1, 0, 7)]


@pytest.fixture
def plans(spark):
    return spark.createDataFrame([(0, "trial", Decimal("0.00")), (1, "basic", Decimal("9.90")), (2, "pro", Decimal("19.90")),
                                  (3, "annual", Decimal("199.00")), (4, "churn", None)], "plan_id int, plan_name string, price decimal(5,2)")


def events(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date")


def test_payments_keep_the_day_of_the_start(spark, plans):
    rows = events(spark, [
        (1, TRIAL, D(2021, 1, 24)), (1, BASIC, D(2021, 1, 31)), (1, BASIC, D(2021, 1, 31)),
        # Two changes on one day: the greater plan counts.  The charge of April 30 still falls to the old plan.
        (1, PRO, D(2021, 5, 1)), (1, BASIC, D(2021, 5, 1)), (1, CHURN, D(2021, 6, 1)),
        (2, ANNUAL, D(2020, 2, 29)), (3, BASIC, D(2022, 1, 1))])
    got = S.payments(rows, plans)
    assert rows_of(got, "customer_id", "payment_no", "payment_date", "plan_id") == [
        (1, 1, D(2021, 1, 31), BASIC), (1, 2, D(2021, 2, 28), BASIC), (1, 3, D(2021, 3, 31), BASIC), (1, 4, D(2021, 4, 30), BASIC),
        (1, 5, D(2021, 5, 1), PRO), (2, 1, D(2020, 2, 29), ANNUAL), (2, 2, D(2021, 2, 28), ANNUAL)]
    assert {r["amount"] for r in got.where("plan_id = 2").collect()} == {Decimal("19.90")}


def test_payments_table_is_replaced(spark, plans, tmp_path):
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    plans.write.parquet(f"{base}/plan_catalog.parquet")
    events(spark, [(1, BASIC, D(2021, 12, 1))]).write.parquet(f"{base}/plan_events.parquet")
    assert S.payments_job(spark, base, out=out).count() == 1
    assert S.payments_job(spark, base, until=D(2022, 2, 1), out=out).count() == 3
    assert len(versions(spark, out)) == 2


def test_cohorts_count_customers_who_return(spark):
    rows = events(spark, [
        (1, TRIAL, D(2021, 1, 5)), (1, BASIC, D(2021, 1, 12)), (1, CHURN, D(2021, 2, 12)), (1, PRO, D(2021, 4, 1)),
        (2, TRIAL, D(2021, 1, 30)), (2, CHURN, D(2021, 2, 6)),
        # Paid before the first trial.
        (3, BASIC, D(2020, 12, 1)), (3, TRIAL, D(2021, 3, 1)), (3, TRIAL, D(2021, 4, 2)),
        (4, BASIC, D(2021, 1, 1))])
    got = S.retention_cohorts(rows)
    assert rows_of(got, *got.columns) == [
        (D(2021, 1, 1), 0, 2, 2, 1, 100.0), (D(2021, 1, 1), 1, 2, 0, 0, 0.0), (D(2021, 1, 1), 2, 2, 0, 0, 0.0),
        (D(2021, 1, 1), 3, 2, 1, 1, 50.0), (D(2021, 3, 1), 0, 1, 1, 0, 100.0), (D(2021, 3, 1), 1, 1, 1, 0, 100.0)]


def test_calendar_has_every_month_and_plan(spark, plans):
    rows = events(spark, [(1, TRIAL, D(2021, 1, 5)), (1, TRIAL, D(2021, 1, 5)), (1, PRO, D(2021, 1, 12)), (2, TRIAL, D(2021, 1, 30)),
                          (2, CHURN, D(2021, 3, 6)), (2, 77, D(2021, 9, 6))])
    got = S.plan_calendar(rows, plans)
    assert got.count() == 3 * 5
    assert rows_of(got.where("starts > 0 OR holders > 0"), "month_start", "plan_id", "starts", "holders", "holder_pct") == [
        (D(2021, 1, 1), TRIAL, 2, 1, 50.0), (D(2021, 1, 1), PRO, 1, 1, 50.0),
        (D(2021, 2, 1), TRIAL, 0, 1, 50.0), (D(2021, 2, 1), PRO, 0, 1, 50.0),
        (D(2021, 3, 1), PRO, 0, 1, 50.0), (D(2021, 3, 1), CHURN, 1, 1, 50.0)]


def test_no_rows(spark, plans):
    assert B.monthly_statements(ledger(spark, [])).collect() == []
    for job in (S.retention_cohorts, lambda e: S.payments(e, plans), lambda e: S.plan_calendar(e, plans)):
        assert job(events(spark, [])).collect() == []
