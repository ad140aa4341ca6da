"""Audit of raw tables before they are loaded: repeated, incomplete and dangling rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.sources.tables import read_table


@dataclass(frozen=True)
class Check:
    """What to look at in a table: columns that number its rows and so say nothing about repeats,
    and the columns that refer to others, with the table and the columns they refer to."""

    numbering: tuple[str, ...] = ()
    reference: tuple[str, ...] = ()
    target: str | None = None
    target_columns: tuple[str, ...] = ()


CHECKS = {
    "property_sales": Check(numbering=("unique_id",)),
    "till_receipts": Check(),
    "case_reports": Check(),
    "vaccination_reports": Check((), ("location", "date"), "case_reports", ("location", "date")),
    "plan_catalog": Check(),
    "plan_events": Check((), ("plan_id",), "plan_catalog", ("plan_id",)),
    "bank_regions": Check(),
    "node_assignments": Check((), ("region_id",), "bank_regions", ("region_id",)),
    "ledger_entries": Check((), ("customer_id",), "node_assignments", ("customer_id",)),
    "product_tree": Check((), ("parent_id",), "product_tree", ("id",)),
    "style_prices": Check((), ("id",), "product_tree", ("id",)),
    "basket_lines": Check((), ("prod_id",), "style_prices", ("product_id",)),
}


def orphans(table: DataFrame, target: DataFrame, check: Check) -> DataFrame:
    """One row with the number of rows that refer to nothing.  Rows with a NULL in the reference
    refer to nothing on purpose and don't count.

    References are counted per distinct value before the join, so a value on very many rows is one
    row there.
    """
    keys = [f"key_{i}" for i in range(len(check.reference))]
    used = (table.dropna(subset=list(check.reference)).groupBy(*(F.col(c).alias(k) for c, k in zip(check.reference, keys)))
            .agg(F.count("*").alias("uses")))
    there = target.select(*(F.col(c).alias(k) for c, k in zip(check.target_columns, keys))).distinct()
    return used.join(there, keys, "left_anti").agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("orphan_rows"))


def audit(tables: Mapping[str, DataFrame], checks: Mapping[str, Check] = CHECKS) -> DataFrame:
    """One row for each table in ``checks``, empty ones too: ``rows``, ``repeated_rows`` (rows less
    distinct rows, NULLs being equal), ``incomplete_rows`` (with a NULL in any column) and
    ``orphan_rows`` (whose reference has no match)."""
    def row(name: str, check: Check) -> DataFrame:
        table = tables[name]
        missing = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in table.columns))
        distinct = table.groupBy(*(c for c in table.columns if c not in check.numbering)).agg(
            F.count("*").alias("copies"), F.count_if(missing).alias("incomplete"))
        dangling = orphans(table, tables[check.target], check).scalar() if check.target else F.lit(0).cast("long")
        whole = F.coalesce(F.sum("copies"), F.lit(0))
        return distinct.agg(whole.alias("rows"), (whole - F.count("*")).alias("repeated_rows"),
                            F.coalesce(F.sum("incomplete"), F.lit(0)).alias("incomplete_rows")).select(
            F.lit(name).alias("table_name"), "*", dangling.alias("orphan_rows"))

    return reduce(DataFrame.union, (row(*item) for item in checks.items()))


def raw_tables_job(spark, base):
    """Audit all raw tables in ``base``."""
    return audit({name: read_table(spark, base, name) for name in CHECKS})
