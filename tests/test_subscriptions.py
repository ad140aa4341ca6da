"""Subscription transitions on hand-made plan histories, including repeated rows and
two changes on one day."""

import datetime as dt

from casebook.plans import subscriptions as S

D = dt.date


def events(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date")


def test_repeats_follow_each_other(spark):
    # Customer 1: a repeated trial row, then churn.  Only the last copy is followed by churn.
    e = events(spark, [(1, 0, D(2020, 1, 1)), (1, 0, D(2020, 1, 1)), (1, 4, D(2020, 1, 8)),
                       (2, 0, D(2020, 1, 1)), (2, 1, D(2020, 1, 8)), (2, 2, D(2020, 1, 8))])
    r = S.trial_churn(e).first()
    assert r.direct_churn == 1
    assert abs(r.direct_churn_percentage - 100 / 6) < 1e-9 and abs(r.pct_of_customers - 50.0) < 1e-9
    conv = {row.next_plan: row.converted_customers for row in S.trial_conversion(e).collect()}
    assert conv == {0: 1, 4: 1, 1: 1}


def test_same_day_changes_order_by_plan(spark):
    e = events(spark, [(2, 0, D(2020, 12, 25)), (2, 1, D(2021, 1, 2)), (2, 2, D(2021, 1, 2)),
                       (2, 3, D(2021, 3, 1)), (3, 2, D(2020, 5, 1)), (3, 1, D(2020, 6, 1))])
    up = S.annual_upgrades(e, year=2021).first()
    assert (up.annual_plan_count, up.upgrades_in_year) == (1, 1)
    down = S.downgrades(e, year=2020).first()
    assert (down.down_graded_count, down.downgrades_in_year) == (1, 1)
    snap = {r.plan_id: r.customers for r in S.plan_snapshot(e, D(2021, 1, 2)).collect()}
    assert snap == {2: 1, 1: 1}


def test_waiting_time_bands(spark):
    e = events(spark, [(1, 0, D(2020, 1, 1)), (1, 3, D(2020, 1, 31)), (2, 0, D(2020, 1, 1)), (2, 3, D(2020, 2, 1)),
                       (3, 0, D(2020, 3, 1)), (3, 3, D(2020, 2, 28)), (4, 0, D(2020, 1, 1)), (4, 3, D(2020, 12, 1))])
    bands = {r.classification: r.dist for r in S.upgrade_histogram(e).collect()}
    assert bands == {"0-30": 1, "30-60": 1, "230-350": 2}
    assert S.days_to_annual(e).first().avg_days_to_upgrade == (30 + 31 - 2 + 335) // 4
