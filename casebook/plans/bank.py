"""Bank: node allocations per customer and the account ledger.

Inputs: ``node_assignments`` (validity intervals of a customer on a node; an open
interval ends on 9999-12-31), ``bank_regions`` and ``ledger_entries`` (one account
transaction, the largest table, with one customer holding about a tenth of all rows).

Transaction types are free text (``Deposit``, ``deposit ``, ``PURCHASE``); they are
compared lower-cased without trailing spaces.  Ledger facts are aggregated per
customer (and month) with partial aggregation before any window, so the busiest
customer's rows are combined on every task and never sequenced row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.arith import int_div
from casebook.functions.calendar import month_start
from casebook.functions.text import label_key
from casebook.operators.metrics import count_by_category, percentiles
from casebook.operators.temporal import running_total
from casebook.plans._report import stack_report
from casebook.session import fresh_folder, lasting_folder
from casebook.sources.schemas import LEDGER_ENTRIES, declare
from casebook.sources.store import publish
from casebook.sources.tables import read_table

OPEN_END = dt.date(9999, 12, 31)
VALID_TYPES = ("deposit", "purchase", "withdrawal")

LEDGER_SCHEMA = declare(
    ("customer_id", "bigint"), ("txn_date", "date"), ("txn_type", "string"), ("txn_amount", "int"),
    ("signed_amount", "bigint"), ("loaded_at", "timestamp_ntz"),
)
QUARANTINE_SCHEMA = declare(*[(f.name, f.dataType) for f in LEDGER_ENTRIES.fields], ("reason", "string"))


def txn_kind() -> Column:
    """Normalised transaction type: lower-cased, trailing spaces removed."""
    return label_key("txn_type")


def signed_amount() -> Column:
    """The amount with its sign: deposits add, every other type subtracts."""
    amount = F.col("txn_amount").cast("long")
    return F.when(txn_kind() == "deposit", amount).otherwise(-amount)


# ---------------------------------------------------------------- nodes

def node_count(nodes: DataFrame) -> DataFrame:
    return nodes.agg(F.count_distinct("node_id").alias("node_count"))


def nodes_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    per = nodes.groupBy("region_id").agg(F.count("node_id").alias("node_count"),
                                         F.count_distinct("node_id").alias("distinct_nodes"))
    return per.join(regions, "region_id", "inner").select("region_id", "region_name", "node_count",
                                                          "distinct_nodes").orderBy(F.col("node_count").desc())


def customers_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    per = nodes.groupBy("region_id").agg(F.count_distinct("customer_id").alias("customer_count"))
    return per.join(regions, "region_id", "inner").select("region_id", "region_name", "customer_count").orderBy(
        F.col("customer_count").desc())


def reallocation_days(nodes: DataFrame) -> DataFrame:
    closed = nodes.where(F.col("end_date") != F.lit(OPEN_END))
    days = F.datediff("end_date", "start_date")
    return closed.agg(int_div(F.sum(days), F.count(days)).alias("avg_change_node_days"))


def reallocation_percentiles(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Percentiles of days between a customer's first arrivals on successive nodes."""
    first = nodes.groupBy("customer_id", "region_id", "node_id").agg(F.min("start_date").alias("first_date"))
    w = Window.partitionBy("customer_id").orderBy("first_date", "region_id", "node_id")
    moves = (first.withColumn("moving_days", F.datediff(F.lead("first_date").over(w), F.col("first_date")))
                  .where(F.col("moving_days").isNotNull()))
    p = percentiles(moves, "moving_days", [0.5, 0.8, 0.95], ["median", "percentile_80", "percentile_95"],
                    by=["region_id"])
    return p.join(regions, "region_id", "inner").select("region_id", "region_name", "median", "percentile_80",
                                                        "percentile_95")


# ---------------------------------------------------------------- ledger

def txn_summary(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(txn_kind().alias("txn_type")).agg(
        F.count(F.lit(1)).alias("unique_count"), F.sum(F.col("txn_amount").cast("long")).alias("total_amount"))


def average_deposits(ledger: DataFrame) -> DataFrame:
    per = ledger.where(txn_kind() == "deposit").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("txn_amount").cast("long")).alias("amount"))
    return per.agg(int_div(F.sum("n"), F.count(F.lit(1))).alias("avg_deposit_count"),
                   int_div(F.sum("amount"), F.count(F.lit(1))).alias("avg_deposit_amount"))


def active_customers(ledger: DataFrame) -> DataFrame:
    """Per month number: customers with more than one deposit and exactly one purchase
    or withdrawal, testing the misspelled type (``customer_count``) and the correct one."""
    per = count_by_category(ledger.withColumn("month", F.month("txn_date")), ["customer_id", "month"], txn_kind(),
                            ["deposit", "purchase", "withdrawl", "withdrawal"], ["dep", "pur", "wdl", "wd"])
    as_written = (F.col("dep") > 1) & ((F.col("pur") == 1) | (F.col("wdl") == 1))
    corrected = (F.col("dep") > 1) & ((F.col("pur") == 1) | (F.col("wd") == 1))
    out = per.groupBy("month").agg(F.count_if(as_written).alias("customer_count"),
                                   F.count_if(corrected).alias("count_with_withdrawals"))
    return out.where((F.col("customer_count") > 0) | (F.col("count_with_withdrawals") > 0))


def closing_balance(ledger: DataFrame) -> DataFrame:
    """Running balance per customer over (month number, amount) groups, plus the true
    month-end balance (all groups of the month included)."""
    per = ledger.groupBy("customer_id", F.month("txn_date").alias("txn_month"), "txn_amount").agg(
        F.sum(signed_amount()).alias("net_transaction_amt"))
    out = running_total(per, ["customer_id"], [F.col("txn_month"), F.col("txn_amount").asc_nulls_first()],
                        "net_transaction_amt", "closing_balance", frame="rows")
    out = running_total(out, ["customer_id"], ["txn_month"], "net_transaction_amt", "month_end_balance",
                        frame="range")
    return out.select("customer_id", "txn_month", "txn_amount", "net_transaction_amt", "closing_balance",
                      "month_end_balance")


def balance_range(ledger: DataFrame) -> DataFrame:
    """Per customer: lowest, mean and highest end-of-day balance over the days with
    transactions, for sizing what each customer needs to hold.

    Transactions are summed per customer and day first (partial aggregation), so the
    running balance windows over at most one row per day even for the busiest customer.
    """
    daily = ledger.groupBy("customer_id", "txn_date").agg(F.sum(signed_amount()).alias("net"))
    daily = running_total(daily, ["customer_id"], ["txn_date"], F.coalesce(F.col("net"), F.lit(0)), "balance",
                          frame="rows")
    return daily.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("days"), F.min("balance").alias("min_balance"),
        F.avg("balance").alias("avg_balance"), F.max("balance").alias("max_balance"))


def monthly_customers_approx(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct customers per calendar month (HyperLogLog++)."""
    return ledger.groupBy(month_start("txn_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("customer_id", rsd).alias("active_customers"))


def customer_profile(nodes: DataFrame, regions: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per customer seen in allocations or the ledger."""
    alloc = nodes.groupBy("customer_id").agg(
        F.max_by("region_id", F.struct(F.col("start_date"), -F.col("region_id"))).alias("region_id"),
        F.max_by(F.when(F.col("end_date") == F.lit(OPEN_END), F.col("node_id")),
                 F.when(F.col("end_date") == F.lit(OPEN_END),
                        F.struct(F.col("start_date"), -F.col("node_id")))).alias("current_node"),
        F.count_distinct("region_id", "node_id", "start_date", "end_date").alias("allocations"))
    k = txn_kind()
    amount = F.col("txn_amount").cast("long")
    txns = ledger.groupBy("customer_id").agg(
        F.count_if(k == "deposit").alias("deposits"), F.count_if(k == "withdrawal").alias("withdrawals"),
        F.coalesce(F.sum(F.when(k == "deposit", amount).otherwise(-amount)), F.lit(0)).alias("balance"))
    both = alloc.join(txns, "customer_id", "full")
    return both.join(regions, "region_id", "left").select(
        "customer_id", "region_id", "region_name", "current_node", "allocations",
        F.coalesce("deposits", F.lit(0)).alias("deposits"), F.coalesce("withdrawals", F.lit(0)).alias("withdrawals"),
        F.coalesce("balance", F.lit(0)).alias("balance"))


def validate_ledger(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into a typed ledger and a quarantine with reasons.

    Valid rows have a customer, a date, a type that normalises (trimmed, lower-cased)
    to deposit, purchase or withdrawal, and a positive amount.  Each input row lands in
    exactly one of the two outputs; repeated rows are kept.
    """
    kind = F.lower(F.trim(F.col("txn_type")))
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
               .when(F.col("txn_date").isNull(), F.lit("missing txn_date"))
               .when(kind.isNull() | ~kind.isin(*VALID_TYPES), F.lit("unknown txn_type"))
               .when(F.col("txn_amount").isNull(), F.lit("missing txn_amount"))
               .when(F.col("txn_amount") <= 0, F.lit("non-positive txn_amount")))
    tagged = raw.withColumn("reason", reason)
    amount = F.col("txn_amount").cast("long")
    valid = tagged.where(F.col("reason").isNull()).select(
        "customer_id", "txn_date", kind.alias("txn_type"), "txn_amount",
        F.when(kind == "deposit", amount).otherwise(-amount).alias("signed_amount"), "loaded_at")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def load_ledger(spark: SparkSession, base: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Validate ``ledger_entries`` and store ``{out}/ledger`` and ``{out}/quarantine``.

    Both are stored tables (see ``casebook.sources.store``), so a rerun after a stop
    replaces them as a whole.  Returns the stored ledger and quarantine.
    """
    valid, rejected = validate_ledger(read_table(spark, base, "ledger_entries"))
    return (publish(valid, f"{out}/ledger", LEDGER_SCHEMA),
            publish(rejected, f"{out}/quarantine", QUARANTINE_SCHEMA))


def case_report(nodes: DataFrame, regions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every node and transaction question as one long table, ending with balances."""
    return stack_report({
        "node_count": (node_count(nodes), []),
        "nodes_by_region": (nodes_by_region(nodes, regions), ["region_id"]),
        "customers_by_region": (customers_by_region(nodes, regions), ["region_id"]),
        "reallocation_days": (reallocation_days(nodes), []),
        "reallocation_percentiles": (reallocation_percentiles(nodes, regions), ["region_id"]),
        "txn_summary": (txn_summary(ledger), ["txn_type"]),
        "average_deposits": (average_deposits(ledger), []),
        "active_customers": (active_customers(ledger), ["month"]),
        "closing_balance": (closing_balance(ledger), ["customer_id", "txn_month", "txn_amount"]),
    })


# ---------------------------------------------------------------- jobs (spark, base folder)

def _nodes(spark, base):
    return read_table(spark, base, "node_assignments"), read_table(spark, base, "bank_regions")


def node_count_job(spark, base):
    return node_count(read_table(spark, base, "node_assignments"))


def nodes_by_region_job(spark, base):
    return nodes_by_region(*_nodes(spark, base))


def customers_by_region_job(spark, base):
    return customers_by_region(*_nodes(spark, base))


def reallocation_days_job(spark, base):
    return reallocation_days(read_table(spark, base, "node_assignments"))


def reallocation_percentiles_job(spark, base):
    return reallocation_percentiles(*_nodes(spark, base))


def txn_summary_job(spark, base):
    return txn_summary(read_table(spark, base, "ledger_entries"))


def average_deposits_job(spark, base):
    return average_deposits(read_table(spark, base, "ledger_entries"))


def active_customers_job(spark, base):
    return active_customers(read_table(spark, base, "ledger_entries"))


def closing_balance_job(spark, base):
    return closing_balance(read_table(spark, base, "ledger_entries"))


def balance_range_job(spark, base):
    return balance_range(read_table(spark, base, "ledger_entries"))


def monthly_customers_approx_job(spark, base):
    return monthly_customers_approx(read_table(spark, base, "ledger_entries"))


def customer_profile_job(spark, base):
    return customer_profile(*_nodes(spark, base), read_table(spark, base, "ledger_entries"))


def typed_load_job(spark, base, out: str | None = None):
    ledger, _quarantine = load_ledger(spark, base, out or lasting_folder(spark, "ledger_load", base))
    return ledger


def case_report_job(spark, base):
    """Load allocations and transactions into stored tables, then answer all questions from
    the stored copies.  Transactions are kept as they are, so each answer equals that of its
    single question."""
    out = fresh_folder(spark, "bank_case")
    nodes = publish(read_table(spark, base, "node_assignments"), f"{out}/node_assignments",
                    read_table(spark, base, "node_assignments").schema)
    ledger = publish(read_table(spark, base, "ledger_entries"), f"{out}/ledger_entries", LEDGER_ENTRIES)
    return case_report(nodes, read_table(spark, base, "bank_regions"), ledger)
