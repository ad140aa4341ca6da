"""Figures that hold until they change, month by month.

Facts say when something changed: a transaction, a new plan.  Reports want a row for every month,
those without a change too.  These operators work on one row per entity and month with a change,
so an entity with very many facts is summed before any window sees it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_range(first: Column, last: Column) -> Column:
    """First days of the months from ``first`` to ``last``; NULL when ``last`` comes before it."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def fill_months(df: DataFrame, by: Sequence[str], month: str, until: Column, filled: str = "filled") -> DataFrame:
    """Repeat each row for the months after it, up to its entity's next row or ``until``.

    ``df`` has at most one row per entity (``by``) and ``month`` (a month's first day).  The new
    column ``filled`` is true for the repeated rows.  Rows after ``until`` stay as they are.
    """
    following = F.lead(month).over(Window.partitionBy(*by).orderBy(month))
    last = df.withColumn("__last", F.greatest(F.col(month), F.coalesce(F.add_months(following, -1), until)))
    out = last.withColumn("__month", F.explode(month_range(F.col(month), F.col("__last"))))
    return out.withColumns({filled: F.col("__month") > F.col(month), month: F.col("__month")}).drop("__month", "__last")
