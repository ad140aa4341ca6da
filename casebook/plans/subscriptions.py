"""Subscriptions: plan-change history per customer (trial, monthly, annual, churn).

A plan holds until the customer's next row.  The next plan of a row comes from a
``lead`` window per customer ordered by start date then plan id; customers have a
handful of rows each, so these windows stay small per task.  Whole-history figures
(latest plan, first paid plan) are single aggregations with ``max_by``/``min_by``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.arith import int_div, ratio_pct
from casebook.operators.cleaning import band
from casebook.operators.temporal import state_as_of, time_between, transitions
from casebook.plans._report import stack_report
from casebook.session import fresh_folder, lasting_folder
from casebook.sources.schemas import PLAN_EVENTS, declare
from casebook.sources.store import publish
from casebook.sources.tables import read_table

TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4

# Waiting-time labels for trial-to-annual gaps in days: (label, first day, last day).
# The first band starts at 0 and later bands are 30 days wide; everything outside
# them (negative or above 330 days) falls into the catch-all label.
UPGRADE_BANDS = (
    ("0-30", 0, 30), ("30-60", 31, 60), ("60-90", 61, 90), ("90-120", 91, 120), ("120-150", 121, 150),
    ("150-180", 151, 180), ("180-210", 181, 210), ("210-240", 211, 240), ("240-270", 241, 270),
    ("270-300", 271, 300), ("300-330", 301, 330),
)
UPGRADE_OTHER = "230-350"

LOADED_SCHEMA = declare(("customer_id", "bigint"), ("plan_id", "int"), ("plan_name", "string"),
                        ("start_date", "date"))
QUARANTINE_SCHEMA = declare(*[(f.name, f.dataType) for f in PLAN_EVENTS.fields], ("reason", "string"))


def with_next(events: DataFrame) -> DataFrame:
    """Each row with ``next_plan`` and ``next_date`` from the following row of the same
    customer (rows ordered by start date, then plan id), as weighted rows.

    Repeated rows are identical, so they sit next to each other in that order: of ``m``
    copies, ``m - 1`` are followed by another copy and the last by the next distinct
    row.  The window therefore runs over distinct rows only (at most one per customer,
    day and plan, whatever the number of repeats), and the result carries ``weight``,
    the number of input rows each output row stands for.  Sum ``weight`` to count rows.
    """
    distinct = events.groupBy("customer_id", "start_date", "plan_id").agg(F.count(F.lit(1)).alias("__m"))
    nxt = transitions(distinct, ["customer_id"], ["start_date", "plan_id"], "plan_id", time="start_date",
                      next_state="__lead_plan", next_time="__lead_date")
    both = F.explode(F.array(
        F.struct(F.col("plan_id").alias("next_plan"), F.col("start_date").alias("next_date"),
                 (F.col("__m") - 1).alias("weight")),
        F.struct(F.col("__lead_plan").alias("next_plan"), F.col("__lead_date").alias("next_date"),
                 F.lit(1).cast("long").alias("weight"))))
    return (nxt.select("customer_id", "plan_id", "start_date", both.alias("__n"))
               .select("customer_id", "plan_id", "start_date", "__n.next_plan", "__n.next_date", "__n.weight")
               .where(F.col("weight") > 0))


def _count_rows(cond: Column) -> Column:
    """Number of input rows meeting ``cond`` among weighted rows from ``with_next``."""
    return F.coalesce(F.sum(F.when(cond, F.col("weight"))), F.lit(0)).cast("long")


def _in_year(c: Column, year: int) -> Column:
    return (c >= F.lit(dt.date(year, 1, 1))) & (c <= F.lit(dt.date(year, 12, 31)))


def customers(events: DataFrame) -> DataFrame:
    return events.agg(F.count_distinct("customer_id").alias("customer_count"))


def trials_by_month(events: DataFrame) -> DataFrame:
    return events.where(F.col("plan_id") == TRIAL).groupBy(F.month("start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("dist_of_trial"))


def starts_after(events: DataFrame, plans: DataFrame, after: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    per = events.where(F.col("start_date") > F.lit(after)).groupBy("plan_id").agg(F.count(F.lit(1)).alias("n"))
    return per.join(plans, "plan_id", "inner").groupBy("plan_name").agg(F.sum("n").alias("dist_of_plan"))


def churn_rate(events: DataFrame) -> DataFrame:
    g = events.agg(F.count_if(F.col("plan_id") == CHURN).alias("churn"),
                   F.count_distinct("customer_id").alias("__n"))
    return g.select("churn", F.round(ratio_pct("churn", "__n"), 2).alias("percent_churned"))


def trial_churn(events: DataFrame) -> DataFrame:
    g = with_next(events).agg(
        _count_rows((F.col("plan_id") == TRIAL) & (F.col("next_plan") == CHURN)).alias("direct_churn"),
        F.sum("weight").alias("__rows"), F.count_distinct("customer_id").alias("__n"))
    return g.select("direct_churn", ratio_pct("direct_churn", "__rows").alias("direct_churn_percentage"),
                    ratio_pct("direct_churn", "__n").alias("pct_of_customers"))


def trial_conversion(events: DataFrame) -> DataFrame:
    rows = events.agg(F.count(F.lit(1))).scalar()
    n = events.agg(F.count_distinct("customer_id")).scalar()
    per = with_next(events).where(F.col("plan_id") == TRIAL).groupBy("next_plan").agg(
        F.sum("weight").alias("converted_customers"))
    return per.select("next_plan", "converted_customers",
                      ratio_pct("converted_customers", rows).alias("conversion_percentage"),
                      ratio_pct("converted_customers", n).alias("pct_of_customers"))


def plan_snapshot(events: DataFrame, cutoff: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Plans held at ``cutoff``: each customer's latest row on or before it (ties: the
    greatest plan id), counted per plan and as a share of all customers ever seen."""
    n = events.agg(F.count_distinct("customer_id")).scalar()
    held = state_as_of(events.select("customer_id", "plan_id", "start_date"), ["customer_id"], "start_date", cutoff,
                       ["start_date", "plan_id"])
    per = held.groupBy("plan_id").agg(F.count_distinct("customer_id").alias("customers"))
    return per.select("plan_id", "customers",
                      F.round(F.lit(100.0) * F.col("customers") / n.cast("double"), 1).alias("percentage"))


def annual_upgrades(events: DataFrame, year: int = 2020) -> DataFrame:
    nx = with_next(events)
    to_annual = F.col("next_plan") == PRO_ANNUAL
    return nx.agg(_count_rows(to_annual & _in_year(F.col("start_date"), year)).alias("annual_plan_count"),
                  _count_rows(to_annual & _in_year(F.col("next_date"), year)).alias("upgrades_in_year"))


def trial_to_annual_days(events: DataFrame) -> DataFrame:
    """Days from every trial row to every annual row of the same customer (weighted rows:
    ``weight`` row pairs share each gap)."""
    return time_between(events, ["customer_id"], "start_date", F.col("plan_id") == TRIAL,
                        F.col("plan_id") == PRO_ANNUAL, name="days")


def days_to_annual(events: DataFrame) -> DataFrame:
    d = trial_to_annual_days(events).where(F.col("days").isNotNull())
    return d.agg(int_div(F.sum(F.col("days").cast("long") * F.col("weight")), F.sum("weight"))
                 .alias("avg_days_to_upgrade"))


def upgrade_histogram(events: DataFrame) -> DataFrame:
    d = trial_to_annual_days(events)
    return d.groupBy(band(F.col("days"), UPGRADE_BANDS, UPGRADE_OTHER).alias("classification")).agg(
        F.sum("weight").alias("dist")).orderBy(F.col("dist").desc())


def downgrades(events: DataFrame, year: int = 2020) -> DataFrame:
    down = (F.col("plan_id") == PRO_MONTHLY) & (F.col("next_plan") == BASIC_MONTHLY)
    within = with_next(events.where(_in_year(F.col("start_date"), year))).agg(
        _count_rows(down).alias("down_graded_count"))
    moved = with_next(events).agg(_count_rows(down & _in_year(F.col("next_date"), year)).alias("downgrades_in_year"))
    return within.select("down_graded_count", moved.select("downgrades_in_year").scalar().alias("downgrades_in_year"))


def customer_journey(events: DataFrame) -> DataFrame:
    """One row per customer: trial, first paid plan, annual upgrade and churn dates."""
    e = events.where(F.col("plan_id").isNotNull() & F.col("start_date").isNotNull()).distinct()
    p, d = F.col("plan_id"), F.col("start_date")
    paid = p.isin(BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)
    g = e.groupBy("customer_id").agg(
        F.min(F.when(p == TRIAL, d)).alias("trial_date"),
        F.min_by(F.when(paid, p), F.when(paid, F.struct(d, p))).alias("first_paid_plan"),
        F.min(F.when(paid, d)).alias("first_paid_date"),
        F.min(F.when(p == PRO_ANNUAL, d)).alias("annual_date"),
        F.min(F.when(p == CHURN, d)).alias("churn_date"),
        F.count(F.lit(1)).alias("changes"))
    return g.select("customer_id", "trial_date", "first_paid_plan", "first_paid_date", "annual_date", "churn_date",
                    F.datediff("annual_date", "trial_date").alias("days_to_annual"), "changes")


def validate_events(events: DataFrame, plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct valid plan changes with plan names, and rejected rows with a reason."""
    known = plans.select("plan_id", "plan_name").where(F.col("plan_id").isNotNull())
    tagged = events.join(known.withColumnRenamed("plan_id", "__pid"), F.col("plan_id") == F.col("__pid"), "left")
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
               .when(F.col("plan_id").isNull(), F.lit("missing plan_id"))
               .when(F.col("start_date").isNull(), F.lit("missing start_date"))
               .when(F.col("__pid").isNull(), F.lit("unknown plan_id")))
    tagged = tagged.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select("customer_id", "plan_id", "plan_name", "start_date").distinct()
    rejected = tagged.where(F.col("reason").isNotNull()).select(*PLAN_EVENTS.fieldNames(), "reason")
    return valid, rejected


def load_events(spark: SparkSession, base: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Validate plan changes and store ``{out}/plan_events`` and ``{out}/quarantine``."""
    valid, rejected = validate_events(read_table(spark, base, "plan_events"), read_table(spark, base, "plan_catalog"))
    return (publish(valid, f"{out}/plan_events", LOADED_SCHEMA),
            publish(rejected, f"{out}/quarantine", QUARANTINE_SCHEMA))


def case_report(events: DataFrame, plans: DataFrame) -> DataFrame:
    return stack_report({
        "customers": (customers(events), []),
        "trials_by_month": (trials_by_month(events), ["month"]),
        "starts_after": (starts_after(events, plans), ["plan_name"]),
        "churn_rate": (churn_rate(events), []),
        "trial_churn": (trial_churn(events), []),
        "trial_conversion": (trial_conversion(events), ["next_plan"]),
        "plan_snapshot": (plan_snapshot(events), ["plan_id"]),
        "annual_upgrades": (annual_upgrades(events), []),
        "days_to_annual": (days_to_annual(events), []),
        "upgrade_histogram": (upgrade_histogram(events), ["classification"]),
        "downgrades": (downgrades(events), []),
    })


# ---------------------------------------------------------------- jobs (spark, base folder)

def _e(spark, base):
    return read_table(spark, base, "plan_events")


def customers_job(spark, base):
    return customers(_e(spark, base))


def trials_by_month_job(spark, base):
    return trials_by_month(_e(spark, base))


def starts_after_job(spark, base, after: dt.date = dt.date(2019, 12, 31)):
    return starts_after(_e(spark, base), read_table(spark, base, "plan_catalog"), after)


def churn_rate_job(spark, base):
    return churn_rate(_e(spark, base))


def trial_churn_job(spark, base):
    return trial_churn(_e(spark, base))


def trial_conversion_job(spark, base):
    return trial_conversion(_e(spark, base))


def plan_snapshot_job(spark, base, cutoff: dt.date = dt.date(2020, 12, 31)):
    return plan_snapshot(_e(spark, base), cutoff)


def annual_upgrades_job(spark, base, year: int = 2020):
    return annual_upgrades(_e(spark, base), year)


def days_to_annual_job(spark, base):
    return days_to_annual(_e(spark, base))


def upgrade_histogram_job(spark, base):
    return upgrade_histogram(_e(spark, base))


def downgrades_job(spark, base, year: int = 2020):
    return downgrades(_e(spark, base), year)


def customer_journey_job(spark, base):
    return customer_journey(_e(spark, base))


def events_load_job(spark, base, out: str | None = None):
    loaded, _quarantine = load_events(spark, base, out or lasting_folder(spark, "plan_events_load", base))
    return loaded


def case_report_job(spark, base):
    """Load plan changes into a stored table, then answer every question from it."""
    out = fresh_folder(spark, "subscription_case")
    loaded, _q = load_events(spark, base, out)
    events = loaded.select("customer_id", "plan_id", "start_date")
    return case_report(events, read_table(spark, base, "plan_catalog"))
