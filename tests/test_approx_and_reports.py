"""Approximate queries checked against exact answers, and report jobs checked against
the single questions they bundle."""

import bisect

import pytest
from pyspark.sql import functions as F

from casebook.plans import apparel, bank, epidemic, subscriptions, till
from tests.conftest import data_dir


def _rank_ok(sorted_values, value, p, tolerance):
    """Whether ``value`` occurs and some rank it holds is within tolerance*n of p*n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = p * n
    return lo - tolerance * n <= target <= hi + tolerance * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_basket_quartiles_approx_ranks(spark, folder):
    base = data_dir(folder)
    got = apparel.basket_quartiles_approx_job(spark, base).first()
    revs = sorted(r.revenue for r in apparel.basket_revenue(
        spark.read.parquet(f"{base}/basket_lines.parquet")).collect() if r.revenue is not None)
    assert got.baskets == len(revs)
    for p, v in ((0.25, got.q25), (0.5, got.q50), (0.75, got.q75)):
        assert _rank_ok(revs, v, p, 0.01), (p, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_customers_within_five_percent(spark, folder):
    base = data_dir(folder)
    ledger = spark.read.parquet(f"{base}/ledger_entries.parquet")
    exact = {r.m: (r.rows, r.n) for r in ledger.groupBy(F.trunc("txn_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("n")).collect()}
    got = bank.monthly_customers_approx_job(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, n = exact[r.month_start]
        assert r.rows == rows and abs(r.active_customers - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peak_share_approx_ranks(spark, folder):
    base = data_dir(folder)
    values = {}
    for r in epidemic.case_retype_job(spark, base).where("new_cases IS NOT NULL").select("continent",
                                                                                          "new_cases").collect():
        values.setdefault(r.continent, []).append(r.new_cases)
    got = epidemic.peak_share_approx_job(spark, base).collect()
    assert {r.continent for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.continent])
        assert r.rows == len(vs)
        assert _rank_ok(vs, r.p50_new_cases, 0.5, 0.01) and _rank_ok(vs, r.p90_new_cases, 0.9, 0.01)


def _section(report, question):
    return sorted((r.item, r.metric, r.value) for r in report.where(F.col("question") == question).collect())


def test_till_report_matches_single_questions(spark):
    base = data_dir("sf0.01")
    report = till.sales_report_job(spark, base).cache()
    single = till.top_line_job(spark, base).collect()
    assert _section(report, "top_line") == sorted((r.product_line, "max_revenue", str(r.max_revenue)) for r in single)
    counts = till.payment_counts_job(spark, base).collect()
    assert _section(report, "payment_counts") == sorted(
        (r.payment if r.payment is not None else "NULL", "payment_count", str(r.payment_count)) for r in counts)


def test_subscription_report_matches_single_questions(spark):
    base = data_dir("sf0.01")
    report = subscriptions.case_report_job(spark, base).cache()
    # The report answers on loaded plan changes: validated, exact repeats dropped.
    loaded, _ = subscriptions.validate_events(spark.read.parquet(f"{base}/plan_events.parquet"),
                                              spark.read.parquet(f"{base}/plan_catalog.parquet"))
    churn = subscriptions.churn_rate(loaded.select("customer_id", "plan_id", "start_date")).first()
    assert _section(report, "churn_rate") == sorted(
        [("", "churn", str(churn.churn)), ("", "percent_churned", str(churn.percent_churned))])


def test_month_report_set_matches_month_report(spark):
    base = data_dir("sf0.01")
    report = apparel.month_report_set_job(spark, base)
    month = apparel.month_report_job(spark, base).collect()
    totals = {item: value for item, metric, value in _section(report, "product_totals") if metric == "revenue"}
    assert totals == {r.product_name: str(r.revenue) for r in month}


def test_bank_report_balances_match(spark):
    base = data_dir("sf0.001")
    report = bank.case_report_job(spark, base)
    single = bank.closing_balance_job(spark, base).count()
    assert report.where("question = 'closing_balance' AND metric = 'closing_balance'").count() == single
