"""Subscriptions month by month: the payments table, cohorts of trial starters, and the plans held.

A customer holds a plan from its start to the day before the next one.  What customers hold at the
end of each month is counted from changes: a customer who moves to another plan adds one to it and
takes one from the plan before, so the work grows with the changes and not with customers times
months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.arith import pct
from casebook.functions.calendar import month_start
from casebook.operators.joins import broadcast_if_small
from casebook.operators.months import fill_months, month_range
from casebook.operators.temporal import running_total
from casebook.plans.subscriptions import BASIC_MONTHLY, CHURN, PRO_ANNUAL, PRO_MONTHLY, TRIAL
from casebook.session import lasting_folder
from casebook.sources.schemas import PLAN_CATALOG, declare
from casebook.sources.store import publish
from casebook.sources.tables import read_table

# Months between two charges of a plan; other plans charge nothing.
CHARGE_MONTHS = {BASIC_MONTHLY: 1, PRO_MONTHLY: 1, PRO_ANNUAL: 12}
UNTIL = dt.date(2021, 12, 31)

PAYMENTS_SCHEMA = declare(("customer_id", "bigint"), ("payment_no", "int"), ("payment_date", "date"), ("plan_id", "int"),
                          ("plan_name", "string"), ("amount", PLAN_CATALOG["price"].dataType))


def payments(events: DataFrame, plans: DataFrame, until: dt.date = UNTIL) -> DataFrame:
    """Every charge up to ``until``: on the day a plan starts, and each month or year after it.

    The day is counted from the start each time, so a plan of January 31 is charged on February 28
    and then on March 31.  Of several plans started on one day the greatest id counts.  Charges
    are numbered through each customer's plans by how many each plan has, without sorting them.
    """
    starts = events.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    following = F.lead("start_date").over(Window.partitionBy("customer_id").orderBy("start_date"))
    step = F.coalesce(*(F.when(F.col("plan_id") == plan, months) for plan, months in CHARGE_MONTHS.items()))
    held = (starts.withColumn("last", F.least(F.date_sub(following, 1), F.lit(until))).withColumn("step", step)
            .join(broadcast_if_small(plans.select("plan_id", "plan_name", F.col("price").alias("amount"))), "plan_id", "left"))
    # Up to the month that the plan ends in; the day may come too late there.
    dates = F.expr("""
        CASE WHEN step IS NOT NULL AND amount IS NOT NULL AND start_date <= last THEN filter(
            transform(sequence(0, (12 * (year(last) - year(start_date)) + month(last) - month(start_date)) DIV step),
                      n -> add_months(start_date, CAST(n * step AS INT))),
            day -> day <= last)
        ELSE array() END""")
    before = Window.partitionBy("customer_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    return (held.withColumn("dates", dates).withColumn("paid", F.coalesce(F.sum(F.size("dates")).over(before), F.lit(0)))
            .select("*", F.posexplode("dates").alias("place", "payment_date"))
            .select("customer_id", (F.col("paid") + F.col("place") + 1).cast("int").alias("payment_no"), "payment_date",
                    "plan_id", "plan_name", "amount"))


def month_end_plans(events: DataFrame) -> DataFrame:
    """One row for each customer and month with a plan change.

    ``plan_id`` is held at the end of the month (the latest row's, then the greatest), ``previous``
    was held before, and ``first_trial`` is the day of the customer's first trial.
    """
    latest = events.groupBy("customer_id", month_start("start_date").alias("month_start")).agg(
        F.max(F.struct("start_date", "plan_id"))["plan_id"].alias("plan_id"),
        F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).alias("first_trial"))
    customer = Window.partitionBy("customer_id")
    return latest.withColumns({"previous": F.lag("plan_id").over(customer.orderBy("month_start")),
                               "first_trial": F.min("first_trial").over(customer)})


def retention_cohorts(events: DataFrame) -> DataFrame:
    """For the trial starters of each month, how many are subscribed and how many pay at the end
    of that month and of every month after it, up to the last one with a start.

    A customer belongs to the month of its first trial.  Those who return count again.
    """
    states = {"retained": lambda plan: plan != CHURN, "paying": lambda plan: plan.isin(*CHARGE_MONTHS)}
    first = F.col("month_start") == F.col("cohort_month")

    def change(state) -> Column:
        before = F.when(first, F.lit(0)).otherwise(state(F.col("previous")).cast("long"))
        return F.sum(state(F.col("plan_id")).cast("long") - before)

    changes = (month_end_plans(events).withColumn("cohort_month", month_start("first_trial")).where("month_start >= cohort_month")
               .groupBy("cohort_month", "month_start")
               .agg(F.count_if(first).alias("customers"), *(change(s).alias(name) for name, s in states.items())))
    for name in ("customers", *states):
        changes = running_total(changes, ["cohort_month"], ["month_start"], name, name)
    last = events.agg(month_start(F.max("start_date"))).scalar()
    months = fill_months(changes, ["cohort_month"], "month_start", last)
    since = 12 * (F.year("month_start") - F.year("cohort_month")) + F.month("month_start") - F.month("cohort_month")
    return months.select("cohort_month", since.cast("int").alias("months_since"), "customers", "retained", "paying",
                         pct("retained", "customers").alias("retained_pct"))


def plan_calendar(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Starts and holders of each plan in every month, zeros included.

    Repeated rows count once, and plans missing from ``plans`` are ignored.  Who has cancelled
    holds the cancelled plan, so the holders of a month sum to all customers seen by then.
    """
    plans = broadcast_if_small(plans.select("plan_id", "plan_name"))
    events = events.join(plans, "plan_id", "left_semi").select("customer_id", "plan_id", "start_date").distinct()
    starts = events.groupBy(month_start("start_date").alias("month_start"), "plan_id").agg(
        F.count("*").alias("starts"), F.lit(0).cast("long").alias("change"))
    moves = month_end_plans(events).select("month_start", F.explode(F.array(
        F.struct("plan_id", F.lit(1).alias("change")), F.struct(F.col("previous").alias("plan_id"), F.lit(-1).alias("change")))).alias("move"))
    moves = moves.groupBy("month_start", "move.plan_id").agg(
        F.lit(0).cast("long").alias("starts"), F.sum("move.change").alias("change"))
    first, last = (events.agg(month_start(f("start_date"))).scalar() for f in (F.min, F.max))
    every = plans.select("plan_id", "plan_name", F.explode(month_range(first, last)).alias("month_start"))
    # Few rows from here on: one per month and plan.
    found = starts.union(moves).groupBy("month_start", "plan_id").agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"))
    calendar = every.join(found, ["month_start", "plan_id"], "left").fillna(0, ["starts", "change"])
    calendar = running_total(calendar, ["plan_id"], ["month_start"], "change", "holders")
    customers = F.sum("holders").over(Window.partitionBy("month_start"))
    return calendar.select("month_start", "plan_id", "plan_name", "starts", "holders", pct("holders", customers).alias("holder_pct"))


# ---------------------------------------------------------------- jobs (spark, base folder)

def _tables(spark, base):
    return read_table(spark, base, "plan_events"), read_table(spark, base, "plan_catalog")


def payments_job(spark, base, until: dt.date = UNTIL, out: str | None = None):
    """Build and store the payments table; a rerun replaces it."""
    out = out or lasting_folder(spark, "subscription_payments", base)
    return publish(payments(*_tables(spark, base), until), out, PAYMENTS_SCHEMA)


def retention_cohorts_job(spark, base):
    return retention_cohorts(read_table(spark, base, "plan_events"))


def plan_calendar_job(spark, base):
    return plan_calendar(*_tables(spark, base))
