"""Apparel baskets: product, basket, member, segment and category reports.

Inputs: ``basket_lines`` (one product line of a basket), ``style_prices`` (list price
per style) and ``product_tree`` (category > segment > style).  The product table is
derived from the two small dimensions.  Line facts are always aggregated per product
(``prod_id``) with partial aggregation *before* they meet the product table, so the
big side never shuffles row by row and the join sees one row per product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.arith import int_div, pct
from casebook.operators.hierarchy import flatten_hierarchy, tree_paths
from casebook.operators.joins import broadcast_if_small
from casebook.operators.metrics import average_per_entity, percentiles, share_of_total
from casebook.operators.metrics import penetration as basket_penetration
from casebook.operators.ranking import extreme_rows, top_k
from casebook.plans._report import stack_report
from casebook.sources.schemas import BASKET_LINES, declare
from casebook.sources.store import publish
from casebook.sources.tables import read_table
from casebook.session import fresh_folder, lasting_folder

PRODUCT_DETAILS_SCHEMA = declare(
    ("product_id", "string"), ("price", "int"), ("product_name", "string"), ("category_id", "int"),
    ("segment_id", "int"), ("style_id", "int"), ("category_name", "string"), ("segment_name", "string"),
    ("style_name", "string"),
)


# ---------------------------------------------------------------- products

def product_details(tree: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per style price whose style sits under a segment under a category.

    ``product_name`` is ``'<style> <segment> - <category>'``.
    """
    chains = flatten_hierarchy(tree, F.lit(True), ("style", "segment", "category"))
    return (prices.join(chains, prices["id"] == chains["style_id"], "inner")
                  .select("product_id", "price",
                          F.concat("style_name", F.lit(" "), "segment_name", F.lit(" - "), "category_name")
                           .alias("product_name"),
                          "category_id", "segment_id", "style_id", "category_name", "segment_name",
                          "style_name"))


def line_figures(lines: DataFrame) -> dict[str, F.Column]:
    """Aggregates of lines that later combine by plain summation."""
    qty, price, disc = (F.col(c).cast("long") for c in ("qty", "price", "discount"))
    return {
        "quantity": F.sum(qty),
        "revenue": F.sum(qty * price),
        "discount_total": F.sum(qty * price * disc),
        "lines": F.count(F.col("prod_id")),
    }


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: quantity, revenue, discount total (x100) and lines, with product names.

    Lines are pre-aggregated per ``prod_id`` (partial aggregation on every task), then
    inner-joined to the product table; unmatched lines drop.
    """
    per_prod = lines.groupBy("prod_id").agg(*[v.alias(k) for k, v in line_figures(lines).items()])
    return per_prod.join(products, per_prod["prod_id"] == products["product_id"], "inner")


def _matched(lines: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    """Lines joined to the product table (broadcast when its size allows); unmatched drop."""
    dim = broadcast_if_small(products.select("product_id", *cols))
    return lines.join(dim, lines["prod_id"] == dim["product_id"], "inner")


def _rollup(sales: DataFrame, keys: list[str]) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"),
        F.sum("discount_total").alias("discount_total"), F.sum("lines").alias("lines"))


def product_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    s = _rollup(product_sales(lines, products), ["product_name"])
    return s.select("product_name", F.col("quantity").alias("total_qty"), "revenue",
                    int_div("discount_total", F.lit(100)).alias("discount_amount"))


def level_totals(lines: DataFrame, products: DataFrame, level: str) -> DataFrame:
    """Units, revenue and discount per ``segment_name`` or ``category_name``."""
    s = _rollup(product_sales(lines, products), [level])
    return s.select(level, "quantity", "revenue", int_div("discount_total", F.lit(100)).alias("discount"))


def level_leaders(lines: DataFrame, products: DataFrame, level: str) -> DataFrame:
    """Products whose revenue is the largest within their segment or category, ties kept."""
    s = _rollup(product_sales(lines, products), [level, "product_name"])
    best = extreme_rows(s, "revenue", by=[level], extreme_name="max_revenue", aggregated=True)
    return best.select(level, "product_name", "max_revenue")


def top_products(lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    s = _rollup(product_sales(lines, products), ["product_name"])
    top = top_k(s, [F.col("revenue").desc(), F.col("product_name").asc()], k)
    return top.select("product_name", F.col("revenue").alias("revenue_before_discount"))


def product_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's whole-percent share of its segment's revenue."""
    s = product_sales(lines, products).select("prod_id", "segment_name", F.col("revenue").alias("prod_revenue"))
    out = share_of_total(s, "prod_revenue", by=["segment_name"], name="revenue_pct", aggregated=True)
    return out.select("prod_id", "segment_name", "prod_revenue", "revenue_pct")


def segment_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each segment's whole-percent share of its category's revenue."""
    s = _rollup(product_sales(lines, products), ["category_name", "segment_name"])
    s = s.select("segment_name", "category_name", F.col("revenue").alias("seg_revenue"))
    out = share_of_total(s, "seg_revenue", by=["category_name"], name="revenue_pct", aggregated=True)
    return out.select("segment_name", "category_name", "seg_revenue", "revenue_pct")


def category_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    s = _rollup(product_sales(lines, products), ["category_name"]).select("category_name", "revenue")
    return share_of_total(s, "revenue", name="revenue_pct").select("category_name", "revenue", "revenue_pct")


def penetration(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per hundred baskets and percentage of baskets holding each product."""
    return basket_penetration(lines, "txn_id", "product_name", item_lines=_matched(lines, products, "product_name"))


# ---------------------------------------------------------------- baskets

def basket_revenue(lines: DataFrame) -> DataFrame:
    """Revenue before discount per basket (``txn_id``), repeated lines counted."""
    return lines.groupBy("txn_id").agg(F.sum(F.col("qty").cast("long") * F.col("price")).alias("revenue"))


def transactions(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("txn_id").alias("trans_num"))


def basket_size(lines: DataFrame) -> DataFrame:
    return average_per_entity(lines, ["txn_id"], {"avg_prod_num": F.count_distinct("prod_id")})


def basket_quartiles(lines: DataFrame) -> DataFrame:
    return percentiles(basket_revenue(lines), "revenue", [0.25, 0.5, 0.75],
                       ["median_25th", "median_50th", "median_75th"])


def basket_quartiles_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a bounded-memory sketch; ranks are within ``n / accuracy``."""
    rev = basket_revenue(lines)
    return rev.agg(F.count(F.lit(1)).alias("baskets"),
                   F.percentile_approx("revenue", [0.25, 0.5, 0.75], accuracy).alias("__q")).select(
        "baskets", *[F.col("__q")[i].cast("long").alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def basket_discount(lines: DataFrame) -> DataFrame:
    qty, price, disc = (F.col(c).cast("long") for c in ("qty", "price", "discount"))
    return average_per_entity(lines, ["txn_id"], {"avg_discount_amount": int_div(F.sum(qty * price * disc), F.lit(100))})


def member_split(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("member").agg(F.count("txn_id").alias("trans_num"),
                                      F.count_distinct("txn_id").alias("baskets"))
    # One row per flag, so a window over all of them is small and the lines are read once.
    everyone = Window.partitionBy()
    return per.select("member", "trans_num", pct("trans_num", F.sum("trans_num").over(everyone)).alias("trans_pct"),
                      "baskets", pct("baskets", F.sum("baskets").over(everyone)).alias("basket_pct"))


def member_revenue(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("txn_id", "member").agg(
        F.sum(F.col("qty").cast("long") * F.col("price")).alias("revenue"))
    return per.groupBy("member").agg(int_div(F.sum("revenue"), F.count(F.lit(1))).alias("avg_revenue"))


# ---------------------------------------------------------------- month report

def month_lines(lines: DataFrame, month: dt.date) -> DataFrame:
    """Lines whose ``start_txn_time`` falls in the calendar month starting at ``month``.

    Written as a half-open timestamp range so the filter reaches the Parquet scan.
    """
    start = dt.datetime(month.year, month.month, 1)
    end = dt.datetime(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return lines.where((F.col("start_txn_time") >= F.lit(start).cast("timestamp_ntz"))
                       & (F.col("start_txn_time") < F.lit(end).cast("timestamp_ntz")))


def month_report(lines: DataFrame, products: DataFrame, month: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Per product for one month: units, revenue, discount, segment share, penetration."""
    sel = month_lines(lines, month)
    baskets = sel.agg(F.count_distinct("txn_id")).scalar()
    matched = _matched(sel, products, "product_name", "segment_name", "category_name")
    qty, price, disc = (F.col(c).cast("long") for c in ("qty", "price", "discount"))
    per = matched.groupBy("product_name", "segment_name", "category_name").agg(
        F.sum(qty).alias("quantity"), F.sum(qty * price).alias("revenue"),
        int_div(F.sum(qty * price * disc), F.lit(100)).alias("discount"),
        F.count_distinct("txn_id").alias("__baskets"))
    per = share_of_total(per, "revenue", by=["segment_name"], name="revenue_pct", aggregated=True)
    return per.select("product_name", "segment_name", "category_name", "quantity", "revenue", "discount",
                      "revenue_pct", pct("__baskets", baskets).alias("penetration"))


def month_report_set(lines: DataFrame, products: DataFrame, month: dt.date = dt.date(2023, 12, 1),
                     workspace: str | None = None) -> DataFrame:
    """The whole monthly question set over one month's lines, as one long table.

    With ``workspace`` (a folder every executor can reach), the month's lines and the
    product table are stored there first, so the sixteen questions read one pruned copy
    instead of each filtering the full line table and rebuilding the products.
    """
    sel = month_lines(lines, month)
    if workspace:
        sel = publish(sel, f"{workspace}/month_lines", BASKET_LINES)
        products = publish(products, f"{workspace}/products", PRODUCT_DETAILS_SCHEMA)
    return stack_report({
        "product_totals": (product_totals(sel, products), ["product_name"]),
        "transactions": (transactions(sel), []),
        "basket_size": (basket_size(sel), []),
        "basket_quartiles": (basket_quartiles(sel), []),
        "basket_discount": (basket_discount(sel), []),
        "member_split": (member_split(sel), ["member"]),
        "member_revenue": (member_revenue(sel), ["member"]),
        "top_products": (top_products(sel, products), ["product_name"]),
        "segment_totals": (level_totals(sel, products, "segment_name"), ["segment_name"]),
        "segment_leaders": (level_leaders(sel, products, "segment_name"), ["segment_name", "product_name"]),
        "category_totals": (level_totals(sel, products, "category_name"), ["category_name"]),
        "category_leaders": (level_leaders(sel, products, "category_name"), ["category_name", "product_name"]),
        "product_share": (product_share(sel, products), ["prod_id"]),
        "segment_share": (segment_share(sel, products), ["segment_name"]),
        "category_share": (category_share(sel, products), ["category_name"]),
        "penetration": (penetration(sel, products), ["product_name"]),
    })


# ---------------------------------------------------------------- jobs (spark, base folder)

def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, base, "basket_lines")
    products = product_details(read_table(spark, base, "product_tree"), read_table(spark, base, "style_prices"))
    return lines, products


def product_details_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the product detail table, store it, and return the stored rows."""
    products = product_details(read_table(spark, base, "product_tree"), read_table(spark, base, "style_prices"))
    return publish(products, out or lasting_folder(spark, "product_details", base), PRODUCT_DETAILS_SCHEMA)


def product_totals_job(spark, base):
    return product_totals(*_inputs(spark, base))


def transactions_job(spark, base):
    return transactions(read_table(spark, base, "basket_lines"))


def basket_size_job(spark, base):
    return basket_size(read_table(spark, base, "basket_lines"))


def basket_quartiles_job(spark, base):
    return basket_quartiles(read_table(spark, base, "basket_lines"))


def basket_quartiles_approx_job(spark, base):
    return basket_quartiles_approx(read_table(spark, base, "basket_lines"))


def basket_discount_job(spark, base):
    return basket_discount(read_table(spark, base, "basket_lines"))


def member_split_job(spark, base):
    return member_split(read_table(spark, base, "basket_lines"))


def member_revenue_job(spark, base):
    return member_revenue(read_table(spark, base, "basket_lines"))


def top_products_job(spark, base):
    return top_products(*_inputs(spark, base))


def segment_totals_job(spark, base):
    return level_totals(*_inputs(spark, base), "segment_name")


def category_totals_job(spark, base):
    return level_totals(*_inputs(spark, base), "category_name")


def segment_leaders_job(spark, base):
    return level_leaders(*_inputs(spark, base), "segment_name")


def category_leaders_job(spark, base):
    return level_leaders(*_inputs(spark, base), "category_name")


def product_share_job(spark, base):
    return product_share(*_inputs(spark, base))


def segment_share_job(spark, base):
    return segment_share(*_inputs(spark, base))


def category_share_job(spark, base):
    return category_share(*_inputs(spark, base))


def penetration_job(spark, base):
    return penetration(*_inputs(spark, base))


def month_report_job(spark, base, month: dt.date = dt.date(2023, 12, 1)):
    return month_report(*_inputs(spark, base), month)


def month_report_set_job(spark, base, month: dt.date = dt.date(2023, 12, 1)):
    return month_report_set(*_inputs(spark, base), month, workspace=fresh_folder(spark, "apparel_month_report"))


def tree_paths_job(spark, base):
    tree = read_table(spark, base, "product_tree")
    return tree_paths(tree).select("id", "level_name", "root_id", "depth", "path", "leaf")
