"""Items that occur together: combinations of items over baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def basket_sets(lines: DataFrame, basket: str, item: Column) -> DataFrame:
    """``items, baskets``: each distinct set of items (in ascending order) and how many baskets
    hold exactly that.

    ``item`` is NULL for lines that don't count; a basket of such lines has the empty set.  A
    basket's repeated lines are combined on every task, so it may have any number of them.
    """
    return (lines.groupBy(basket).agg(F.sort_array(F.collect_set(item)).alias("items"))
            .groupBy("items").agg(F.count("*").alias("baskets")))


def combinations(sets: DataFrame, names: list[str]) -> DataFrame:
    """Number of ``baskets`` that hold each combination of as many items as there are ``names``,
    from ``basket_sets``.  Its items go to these columns, in ascending order.

    Combinations are laid out once per distinct set, not per basket, and summed before they are
    shuffled.
    """
    rows = sets.select("baskets", F.col("items").alias("rest"))
    for i, name in enumerate(names):
        rows = (rows.select("baskets", *names[:i], "rest", F.posexplode("rest").alias("at", name))
                .withColumn("rest", F.expr("slice(rest, at + 2, size(rest))")).drop("at"))
    return rows.groupBy(*names).agg(F.sum("baskets").alias("baskets"))
