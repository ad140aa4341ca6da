"""Ranking operators: extremes with all ties, top-k, rows above the mean.

Extremes are found by aggregating the measure per group and joining back, not by a
ranking window: the aggregate is computed partially on every task before its shuffle,
so a group holding a third of all rows never lands on a single task, and the join back
is an ordinary equi-join that adaptive execution can broadcast or split when skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def extreme_rows(df: DataFrame, measure: str, by: Sequence[str] = (), largest: bool = True,
                 round_to: int | None = None, extreme_name: str | None = None,
                 aggregated: bool = False) -> DataFrame:
    """Keep every row whose ``measure`` equals its group's maximum (or minimum).

    Ties are all kept.  NULL measures never match.  ``by`` groups compare NULL keys as
    equal.  With ``round_to``, values are compared after rounding to that many
    decimals, which makes ties on floating sums independent of summation order.  When
    ``extreme_name`` is given the group's extreme is added under that name.

    ``aggregated=True`` says ``df`` already holds one row per item of a group (for
    example revenue per product), so a group has few rows: the extreme is then taken
    with a window over the group, which avoids computing ``df`` twice.  Raw fact rows,
    where one group may hold a large share of the table, use the default aggregate and
    join back.
    """
    by = list(by)
    m = F.col(measure)
    key = F.round(m, round_to) if round_to is not None else m
    agg = F.max(key) if largest else F.min(key)
    if aggregated and by:
        out = df.withColumn("__key", key).withColumn("__best", agg.over(Window.partitionBy(*by)))
        out = out.where(F.col("__key") == F.col("__best"))
        if extreme_name:
            out = out.withColumn(extreme_name, F.col("__best"))
        return out.drop("__key", "__best")
    best = df.groupBy(*by).agg(agg.alias("__best"))
    tagged = df.withColumn("__key", key)
    if by:
        best = best.select(*[F.col(k).alias(f"__g_{k}") for k in by], "__best")
        cond = None
        for k in by:
            c = tagged[k].eqNullSafe(best[f"__g_{k}"])
            cond = c if cond is None else cond & c
        cond = cond & (tagged["__key"] == best["__best"])
        out = tagged.join(best, cond, "inner").drop(*[f"__g_{k}" for k in by])
    else:
        # A global extreme is a scalar subquery: one value, evaluated once.
        out = tagged.withColumn("__best", best.scalar()).where(F.col("__key") == F.col("__best"))
    if extreme_name:
        out = out.withColumn(extreme_name, F.col("__best"))
    return out.drop("__key", "__best")


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (),
          rank_name: str | None = None) -> DataFrame:
    """Keep at most ``k`` rows, overall or per group, by a total order.

    Overall, ``orderBy().limit()`` plans a top-k (``TakeOrderedAndProject``) that keeps
    only k rows per task, never sorting the whole input.  Per group, a ``row_number``
    filter lets Spark insert a group limit before the shuffle.  The order should end
    in a unique column so that the cut at k is deterministic.
    """
    if not by:
        out = df.orderBy(*order).limit(k)
        if rank_name:
            # At most k rows reach this window.
            out = out.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
        return out
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k)
    if rank_name:
        out = out.withColumnRenamed("__rn", rank_name)
    else:
        out = out.drop("__rn")
    return out


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                    rank_name: str | None = None) -> DataFrame:
    """One row per group: the first by ``order`` (which should end in a unique column)."""
    return top_k(df, order, 1, by=by, rank_name=rank_name)


def above_average(df: DataFrame, measure: str, strict: bool = True) -> DataFrame:
    """Rows whose ``measure`` is above the mean over the whole table (NULLs skipped)."""
    mean = df.agg(F.avg(measure)).scalar()
    return df.where(F.col(measure) > mean if strict else F.col(measure) >= mean)
