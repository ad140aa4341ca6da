"""Bank figures for every calendar month: account statements, and the money held on each node.

Transactions are summed per customer and month before anything else, so the busiest customer's
rows are combined on every task.  Idle months are filled in afterwards, from the rows that have a
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.calendar import month_start
from casebook.operators.joins import broadcast_if_small
from casebook.operators.months import fill_months, month_range
from casebook.operators.temporal import running_total
from casebook.plans.bank import signed_amount, txn_kind
from casebook.sources.tables import read_table


def monthly_statements(ledger: DataFrame) -> DataFrame:
    """One row per customer and month, from its first transaction to the ledger's last month.

    ``deposits``, ``purchases`` and ``withdrawals`` are the month's sums; types other than deposit
    and purchase count as withdrawals.  A transaction without amount adds nothing to the sums but
    counts as one.  Each month opens with the balance that the month before closed with.
    """
    kind = txn_kind()
    movements = {"deposit": kind == "deposit", "purchase": kind == "purchase", "withdrawal": ~kind.isin("deposit", "purchase")}
    amount = F.coalesce(F.col("txn_amount").cast("long"), F.lit(0))
    months = ledger.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        *(F.sum(F.when(cond, amount).otherwise(0)).alias(f"{name}s") for name, cond in movements.items()),
        *(F.count_if(cond).alias(f"{name}_count") for name, cond in movements.items()))
    net = F.col("deposits") - F.col("purchases") - F.col("withdrawals")
    months = running_total(months, ["customer_id"], ["month_start"], net, "closing_balance")
    last = ledger.agg(month_start(F.max("txn_date"))).scalar()
    months = fill_months(months, ["customer_id"], "month_start", last)
    moved = [f"{name}s" for name in movements] + [f"{name}_count" for name in movements]
    months = months.withColumns({c: F.when(F.col("filled"), 0).otherwise(F.col(c)) for c in moved})
    return months.select("customer_id", "month_start", (F.col("closing_balance") - net).alias("opening_balance"), *moved,
                         "closing_balance")


def node_at_month_ends(nodes: DataFrame, first: F.Column, last: F.Column) -> DataFrame:
    """``customer_id, month_start, region_id, node_id``: where each customer is on the last day of
    each month between the dates ``first`` and ``last``.

    An allocation is laid out over the month ends that it covers, not compared with other rows.
    Of several allocations the one that began last counts, then the lowest region and node.
    """
    covered = F.add_months(month_start(F.date_add(F.least("end_date", F.last_day(last)), 1)), -1)
    months = nodes.withColumn("month_start", F.explode(month_range(month_start(F.greatest("start_date", first)), covered)))
    latest = F.struct((-F.unix_date("start_date")).alias("began"), "region_id", "node_id")
    return (months.groupBy("customer_id", "month_start").agg(F.min(latest).alias("at"))
            .select("customer_id", "month_start", "at.region_id", "at.node_id"))


def node_holdings(nodes: DataFrame, regions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Customers, overdrawn customers and total balance of each node at every month end.

    A customer without transactions so far holds 0; one without an allocation is on no node.
    """
    first, last = ledger.agg(F.min("txn_date")).scalar(), ledger.agg(F.max("txn_date")).scalar()
    net = ledger.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        F.coalesce(F.sum(signed_amount()), F.lit(0)).alias("net"))
    balances = fill_months(running_total(net, ["customer_id"], ["month_start"], "net", "balance"),
                           ["customer_id"], "month_start", month_start(last))
    held = (node_at_month_ends(nodes, first, last)
            .join(balances.select("customer_id", "month_start", "balance"), ["customer_id", "month_start"], "left")
            .groupBy(F.last_day("month_start").alias("month_end"), "region_id", "node_id")
            .agg(F.count("*").alias("customers"), F.count_if(F.col("balance") < 0).alias("overdrawn"),
                 F.coalesce(F.sum("balance"), F.lit(0)).alias("total_balance")))
    return held.join(broadcast_if_small(regions), "region_id", "left").select(
        "month_end", "region_id", "node_id", "region_name", "customers", "overdrawn", "total_balance")


# ---------------------------------------------------------------- jobs (spark, base folder)

def monthly_statements_job(spark, base):
    return monthly_statements(read_table(spark, base, "ledger_entries"))


def node_holdings_job(spark, base):
    return node_holdings(read_table(spark, base, "node_assignments"), read_table(spark, base, "bank_regions"),
                         read_table(spark, base, "ledger_entries"))
