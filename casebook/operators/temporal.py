"""Ordered-time operators: running totals, transitions, state as of a date, gaps between
milestones and nearest events around an anchor date.

Windows partition by the entity (customer, location), so each entity's rows are
sequenced on one task.  Callers aggregate to the grain they need (day, month) before
windowing, which bounds what one task holds even for the busiest entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], value: Column | str,
                  name: str, frame: str = "rows") -> DataFrame:
    """Cumulative sum of ``value`` per ``by`` group in ``order``.

    ``frame="rows"`` adds row by row; ``frame="range"`` gives rows with equal order
    values the same total (peers included), like SQL's default frame.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    if frame == "rows":
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elif frame == "range":
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        raise ValueError(f"unknown frame {frame!r}")
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn(name, F.sum(v).over(w))


def transitions(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], state: str,
                time: str | None = None, next_state: str = "next_state", next_time: str = "next_time",
                gap_days: str | None = None) -> DataFrame:
    """Add the next row's state (and time, and days until it) per entity.

    The order should end in a column that breaks ties, so the next row is defined.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn(next_state, F.lead(state).over(w))
    if time is not None:
        out = out.withColumn(next_time, F.lead(time).over(w))
        if gap_days:
            out = out.withColumn(gap_days, F.datediff(F.col(next_time), F.col(time)))
    return out


def state_as_of(df: DataFrame, by: Sequence[str], time: str, cutoff, order_desc: Sequence[str]) -> DataFrame:
    """Each entity's latest row at or before ``cutoff``.

    ``order_desc`` lists the columns that pick the latest row, greatest first (time
    first, then tie-breakers).  The filter runs first, and the pick is one ``max_by``
    aggregation over the whole row, combined partially on every task, so an entity with
    a huge history is never sequenced on one task.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    order = F.struct(*[F.col(c) for c in order_desc])
    kept = (df.where(F.col(time) <= F.lit(cutoff))
              .groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(by)])
              .agg(F.max_by(row, order).alias("__row")))
    return kept.select("__row.*")


def time_between(df: DataFrame, by: Sequence[str], time: str, start: Column, end: Column,
                 name: str = "days", weight: str = "weight") -> DataFrame:
    """Days from every ``start`` row to every ``end`` row of the same entity, as weighted
    rows.

    Start and end rows are first reduced to distinct dates per entity with their number
    of rows; distinct dates are then paired, and ``weight`` (the product of the two
    numbers) says how many row pairs each output row stands for.  Negative gaps stay.
    The pairing is bounded by the calendar (distinct days), not by how many rows an
    entity has, so repeated rows never multiply the work.  Sum ``weight`` to count
    pairs.
    """
    by = list(by)
    s = df.where(start).groupBy(*by, F.col(time).alias("__start")).agg(F.count(F.lit(1)).alias("__ns"))
    e = df.where(end).groupBy(*by, F.col(time).alias("__end")).agg(F.count(F.lit(1)).alias("__ne"))
    return s.join(e, by, "inner").select(*by, F.datediff("__end", "__start").alias(name),
                                         (F.col("__ns") * F.col("__ne")).alias(weight))


def nearest_to_anchor(events: DataFrame, anchors: DataFrame, by: Sequence[str], time: str, anchor: str,
                      direction: str = "after", strict: bool = True, nearest_name: str | None = None) -> DataFrame:
    """Events of each entity at its first time after (or last before) its anchor time.

    All events at that time are kept (ties).  Implemented as an equi-join on the
    entity, a time filter, a per-entity min (or max) with partial aggregation, and an
    equi-join back on (entity, time).
    """
    by = list(by)
    joined = events.join(anchors.select(*by, anchor), by, "inner")
    t, a = F.col(time), F.col(anchor)
    if direction == "after":
        cond = t > a if strict else t >= a
        pick = F.min(time)
    elif direction == "before":
        cond = t < a if strict else t <= a
        pick = F.max(time)
    else:
        raise ValueError(f"unknown direction {direction!r}")
    side = joined.where(cond)
    best = side.groupBy(*by).agg(pick.alias("__best"))
    out = side.join(best, by, "inner").where(F.col(time) == F.col("__best"))
    if nearest_name:
        out = out.withColumnRenamed("__best", nearest_name)
    else:
        out = out.drop("__best")
    return out
