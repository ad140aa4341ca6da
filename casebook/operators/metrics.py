"""Aggregate figures: shares of a total, percentiles, category counts, per-entity means,
basket penetration.

All of them aggregate with partial (map-side) aggregation before any shuffle.  Totals
over the whole table are scalar subqueries, and group totals are joined back on the
group key, so no single task ever holds a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.arith import int_div, pct


def share_of_total(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "share_pct",
                   integer: bool = True, total_name: str | None = None, aggregated: bool = False) -> DataFrame:
    """Add each row's percentage of the sum of ``value`` over its ``by`` group (or all rows).

    With ``integer`` the share is ``100 * value`` divided by the total, truncated toward
    zero; otherwise a double.  ``aggregated=True`` says ``df`` holds one row per item of
    a group (for example revenue per product), so each group has few rows: the group
    total is then a window sum, which avoids computing ``df`` a second time for a join.
    """
    by = list(by)
    if by and aggregated:
        out = df.withColumn("__total", F.sum(value).over(Window.partitionBy(*by)))
    elif by:
        totals = df.groupBy(*by).agg(F.sum(value).alias("__total"))
        totals = totals.select(*[F.col(k).alias(f"__g_{k}") for k in by], "__total")
        cond = None
        for k in by:
            c = df[k].eqNullSafe(totals[f"__g_{k}"])
            cond = c if cond is None else cond & c
        out = df.join(totals, cond, "left").drop(*[f"__g_{k}" for k in by])
    else:
        out = df.withColumn("__total", df.agg(F.sum(value)).scalar())
    share = int_div(F.col(value).cast("long") * 100, F.col("__total")) if integer else pct(value, "__total")
    out = out.withColumn(name, share)
    if total_name:
        return out.withColumnRenamed("__total", total_name)
    return out.drop("__total")


def percentiles(df: DataFrame, value: str, ps: Sequence[float], names: Sequence[str],
                by: Sequence[str] = (), approx_accuracy: int | None = None) -> DataFrame:
    """Percentiles of ``value`` per group, skipping NULLs.

    Exact percentiles interpolate linearly at position ``p * (n - 1)``; Spark keeps one
    counter per distinct value, so memory grows with the number of distinct values, not
    rows.  With ``approx_accuracy`` the Greenwald-Khanna sketch of ``percentile_approx``
    is used instead (rank error about ``n / accuracy``), in bounded memory.
    """
    if approx_accuracy is None:
        agg = F.percentile(F.col(value).cast("double"), list(ps))
    else:
        agg = F.percentile_approx(F.col(value), list(ps), approx_accuracy)
    grouped = df.groupBy(*by) if by else df.groupBy()
    out = grouped.agg(agg.alias("__p"))
    return out.select(*by, *[F.col("__p")[i].alias(n) for i, n in enumerate(names)])


def count_by_category(df: DataFrame, by: Sequence[str], category: Column, values: Sequence[str],
                      names: Sequence[str] | None = None) -> DataFrame:
    """One count column per category value (zero when absent), per ``by`` group."""
    names = list(names or values)
    aggs = [F.count_if(category == F.lit(v)).alias(n) for v, n in zip(values, names)]
    return df.groupBy(*by).agg(*aggs)


def average_per_entity(df: DataFrame, entity: Sequence[str], measures: dict[str, Column],
                       by: Sequence[str] = (), truncate: bool = True) -> DataFrame:
    """Total each measure per entity (basket, customer), then average over entities.

    With ``truncate`` the mean is the integer ``sum div count`` of the per-entity totals
    (count of non-NULL totals), otherwise a double.  Both stages aggregate partially.
    """
    by = list(by)
    per_entity = df.groupBy(*by, *entity).agg(*[expr.alias(n) for n, expr in measures.items()])
    outs = []
    for n in measures:
        if truncate:
            outs.append(int_div(F.sum(n), F.count(n)).alias(n))
        else:
            outs.append(F.avg(n).alias(n))
    return per_entity.groupBy(*by).agg(*outs) if by else per_entity.agg(*outs)


def penetration(lines: DataFrame, basket: str, item: str, item_lines: DataFrame | None = None,
                baskets: Column | None = None) -> DataFrame:
    """Per item: lines per hundred baskets (integer) and share of baskets holding it.

    ``baskets`` is the denominator (distinct baskets); by default counted from
    ``lines``.  ``item_lines`` may be a subset of ``lines`` (for example lines that
    matched a product) over which items are counted.
    """
    item_lines = lines if item_lines is None else item_lines
    if baskets is None:
        baskets = lines.agg(F.count_distinct(basket)).scalar()
    per_item = item_lines.groupBy(item).agg(
        F.count(item).alias("__lines"), F.count_distinct(basket).alias("__baskets"))
    return per_item.select(
        item,
        int_div(F.col("__lines") * 100, baskets).alias("penetration"),
        pct("__baskets", baskets).alias("basket_penetration"),
    )
