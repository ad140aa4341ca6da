"""Apparel products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.arith import pct
from casebook.operators.item_sets import basket_sets, combinations
from casebook.operators.joins import broadcast_if_small
from casebook.plans.apparel import product_details
from casebook.sources.tables import read_table

COLUMNS = ["product_id_1", "product_id_2", "product_id_3"]


def product_triples(lines: DataFrame, prices: DataFrame, tree: DataFrame) -> DataFrame:
    """How many baskets hold each three products together, with the share of all baskets.

    A basket holds a product if it has a line of it with at least one unit.  ``ranking`` is shared
    by triples in equally many baskets, and the next rank is skipped for each.
    """
    products = broadcast_if_small(
        product_details(tree, prices).groupBy("product_id").agg(F.min("product_name").alias("product_name")))
    known = lines.join(products.select(F.col("product_id").alias("known")), F.col("prod_id") == F.col("known"), "left")
    sets = basket_sets(known, "txn_id", F.when(F.col("qty") >= 1, F.col("known")))
    triples = combinations(sets, COLUMNS)
    # Ranked by distinct numbers of baskets, which are few however many triples there are.
    steps = triples.groupBy("baskets").agg(F.count("*").alias("ties"))
    above = Window.orderBy(F.desc("baskets")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = steps.select("baskets", (F.coalesce(F.sum("ties").over(above), F.lit(0)) + 1).cast("int").alias("ranking"))
    out = triples.withColumn("basket_pct", pct("baskets", sets.agg(F.sum("baskets")).scalar())).join(ranks, "baskets")
    names = [c.replace("_id_", "_name_") for c in COLUMNS]
    for column, name in zip(COLUMNS, names):
        out = out.join(products.select(F.col("product_id").alias(column), F.col("product_name").alias(name)), column)
    return out.select(*COLUMNS, *names, "baskets", "basket_pct", "ranking")


def product_triples_job(spark, base):
    return product_triples(*(read_table(spark, base, t) for t in ("basket_lines", "style_prices", "product_tree")))
