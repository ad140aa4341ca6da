"""Windows over a possibly hot entity (one customer may hold a third of all rows) must
read rows already aggregated to a bounded grain, never raw scanned rows."""

import pytest

from casebook.plans import bank, epidemic, subscriptions
from tests.conftest import data_dir

PASS_THROUGH = ("Sort", "Exchange", "Project", "Filter", "WholeStageCodegen", "InputAdapter", "AQEShuffleRead",
                "ShuffleQueryStage", "ColumnarToRow", "Window")


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _name(node):
    return node.nodeName()


def _window_inputs_aggregated(node):
    """True when every Window reads, through pass-through nodes, from an aggregate."""
    ok = True
    if _name(node) == "Window":
        ok = ok and all(_fed_by_aggregate(c) for c in _children(node))
    return ok and all(_window_inputs_aggregated(c) for c in _children(node))


def _fed_by_aggregate(node):
    name = _name(node)
    if "Aggregate" in name:
        return True
    if any(name.startswith(p) for p in PASS_THROUGH) or name.endswith("Join"):
        kids = _children(node)
        if name.endswith("Join"):
            return any(_fed_by_aggregate(c) for c in kids) and all(
                _fed_by_aggregate(c) or "Scan" not in _name(c) for c in kids)
        return bool(kids) and all(_fed_by_aggregate(c) for c in kids)
    return False


JOBS = [bank.closing_balance_job, bank.balance_range_job, bank.reallocation_percentiles_job,
        epidemic.vaccination_rate_job, subscriptions.trial_churn_job, subscriptions.annual_upgrades_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_windows_read_aggregated_rows(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan()
    assert _window_inputs_aggregated(plan)


def test_checker_flags_a_window_over_raw_rows(spark):
    from pyspark.sql import functions as F

    from casebook.operators import running_total
    ledger = spark.read.parquet(f"{data_dir('sf0.001')}/ledger_entries.parquet")
    raw = running_total(ledger, ["customer_id"], ["txn_date"], F.col("txn_amount"), "t")
    assert not _window_inputs_aggregated(raw._jdf.queryExecution().sparkPlan())
