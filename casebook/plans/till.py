"""Till sales: calendar features and descriptive summaries of receipts.

Product lines are compared without trailing spaces (one line has a trailing-space
variant).  Ties on floating sums are decided after rounding, so they do not depend on
the order in which partial sums were combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.arith import exact_sum, ratio_pct
from casebook.functions.calendar import day_part, month_name, month_start, weekday_name
from casebook.functions.text import rstrip
from casebook.operators.features import calendar_features
from casebook.operators.ranking import extreme_rows
from casebook.plans._report import stack_report
from casebook.session import lasting_folder
from casebook.sources.schemas import declare
from casebook.sources.store import publish
from casebook.sources.tables import read_table

TAX_RATE = 0.05

ENRICHED_SCHEMA = declare(
    ("invoice_id", "string"), ("branch", "string"), ("city", "string"), ("customer_type", "string"),
    ("gender", "string"), ("product_line", "string"), ("unit_price", "double"), ("quantity", "int"),
    ("total", "double"), ("date", "date"), ("time", "string"), ("payment", "string"), ("cogs", "double"),
    ("gross_income", "double"), ("rating", "double"), ("time_of_day", "string"), ("day_of_week", "string"),
    ("month_name", "string"), ("tax", "double"), ("gross_margin_pct", "double"),
)


def line() -> Column:
    """Product line without trailing spaces."""
    return rstrip("product_line")


def tax() -> Column:
    return F.col("cogs") * TAX_RATE


def enrich(receipts: DataFrame) -> DataFrame:
    """Add day part, weekday and month names, recomputed tax and margin; drop the stored
    tax and margin columns."""
    return calendar_features(receipts, "date", "time").withColumns({
        "tax": tax(),
        "gross_margin_pct": ratio_pct("gross_income", "total"),
    }).select(*ENRICHED_SCHEMA.fieldNames())


def store_enriched(receipts: DataFrame, path: str) -> DataFrame:
    return publish(enrich(receipts), path, ENRICHED_SCHEMA)


# ---------------------------------------------------------------- counts and sums

def distinct_values(r: DataFrame, column: Column, name: str) -> DataFrame:
    """The distinct values of one column (NULL included once)."""
    return r.select(column.alias(name)).distinct()


def sales_by_gender(r: DataFrame) -> DataFrame:
    return r.groupBy("gender").agg(F.count("invoice_id").alias("qty"))


def branch_cities(r: DataFrame) -> DataFrame:
    return r.groupBy("branch", "city").agg(F.count(F.lit(1)).alias("sales"))


def payment_counts(r: DataFrame) -> DataFrame:
    return r.groupBy("payment").agg(F.count("payment").alias("payment_count")).orderBy(
        F.col("payment_count").desc())


def line_counts(r: DataFrame) -> DataFrame:
    return r.groupBy(line().alias("product_line")).agg(F.count("product_line").alias("selling")).orderBy(
        F.col("selling").desc())


def monthly_revenue(r: DataFrame) -> DataFrame:
    return r.groupBy(month_name("date").alias("month_name")).agg(F.sum("total").alias("revenue")).orderBy(
        F.col("revenue").desc())


def top_cogs_month(r: DataFrame) -> DataFrame:
    per = r.where(F.col("date").isNotNull()).groupBy(month_name("date").alias("month_name")).agg(
        exact_sum("cogs").alias("max_cog"))
    return extreme_rows(per, "max_cog", round_to=2)


def top_line(r: DataFrame) -> DataFrame:
    per = r.where(F.col("product_line").isNotNull()).groupBy(line().alias("product_line")).agg(
        exact_sum("total").alias("max_revenue"))
    return extreme_rows(per, "max_revenue", round_to=4)


def top_city(r: DataFrame) -> DataFrame:
    per = r.where(F.col("city").isNotNull()).groupBy("city").agg(exact_sum("total").alias("max_revenue"))
    return extreme_rows(per, "max_revenue", round_to=4)


def top_tax_line(r: DataFrame) -> DataFrame:
    per = r.where(F.col("product_line").isNotNull()).groupBy(line().alias("product_line")).agg(
        exact_sum(tax()).alias("max_tax"))
    return extreme_rows(per, "max_tax", round_to=4)


def line_evaluation(r: DataFrame) -> DataFrame:
    """Good or Bad per line: against the mean single sale and against the mean line sum."""
    per = r.groupBy(line().alias("product_line")).agg(F.sum("total").alias("sales_by_product_line"))
    avg_sale = r.agg(F.avg("total")).scalar()
    avg_line = per.agg(F.avg("sales_by_product_line")).scalar()
    s = F.col("sales_by_product_line")
    return per.select(
        "product_line", "sales_by_product_line", avg_sale.alias("avg_sales"),
        F.when(s > avg_sale, F.lit("Good")).otherwise(F.lit("Bad")).alias("product_line_evaluation"),
        F.when(s > avg_line, F.lit("Good")).otherwise(F.lit("Bad")).alias("evaluation_vs_lines"))


def busy_branches(r: DataFrame) -> DataFrame:
    per = r.groupBy("branch").agg(F.sum(F.col("quantity").cast("long")).alias("qty_branch"))
    mean = per.agg(F.avg("qty_branch")).scalar()
    return per.where(F.col("qty_branch") > mean)


def line_by_gender(r: DataFrame) -> DataFrame:
    """Per gender, the most sold line's row count and name (ties: alphabetically first)."""
    per = (r.where(F.col("gender").isNotNull() & F.col("product_line").isNotNull())
             .groupBy(line().alias("line"), "gender").agg(F.count(F.lit(1)).alias("n")))
    # Largest count first, then the alphabetically first line.
    best = per.groupBy("gender").agg(F.max("n").alias("n"),
                                     F.min_by("line", F.struct(-F.col("n"), F.col("line"))).alias("line"))
    def pick(g, c):
        return F.max(F.when(F.col("gender") == g, F.col(c)))

    return best.agg(pick("Male", "n").alias("max_qty_male"), pick("Female", "n").alias("max_qty_female"),
                    pick("Male", "line").alias("top_line_male"), pick("Female", "line").alias("top_line_female"))


def rating_by_line(r: DataFrame) -> DataFrame:
    return r.groupBy(line().alias("product_line")).agg(F.avg("rating").alias("avg_rating")).orderBy(
        F.col("avg_rating").desc())


def sales_by_time(r: DataFrame) -> DataFrame:
    return r.groupBy("time").agg(F.count("invoice_id").alias("sales")).orderBy(F.col("sales").desc())


def revenue_tax_by_type(r: DataFrame) -> DataFrame:
    return r.groupBy("customer_type").agg(F.sum("total").alias("revenue"), F.sum(tax()).alias("tax")).orderBy(
        F.col("revenue").desc())


def type_counts(r: DataFrame) -> DataFrame:
    return r.groupBy("customer_type").agg(F.count("invoice_id").alias("qty"))


def gender_counts(r: DataFrame) -> DataFrame:
    per = r.groupBy("branch", "gender").agg(F.count("invoice_id").alias("qty_per_branch_gender"))
    totals = per.groupBy(F.col("gender").alias("__g")).agg(F.sum("qty_per_branch_gender").alias("qty_gender"))
    return per.join(totals, per["gender"].eqNullSafe(totals["__g"]), "inner").select(
        "branch", "gender", "qty_per_branch_gender", "qty_gender")


def _rating_by(r: DataFrame, label: Column, name: str) -> DataFrame:
    """Mean rating per label and branch, plus one all-branch row (branch NULL) per label.

    One aggregation over two grouping sets; a row whose own branch is NULL counts only
    in the all-branch row.
    """
    df = r.select(label.alias(name), "branch", "rating")
    g = df.groupingSets([[name, "branch"], [name]], name, "branch").agg(
        F.avg("rating").alias("avg_rating"), F.grouping("branch").alias("__all"))
    keep = (F.col("__all") == 1) | F.col("branch").isNotNull()
    return g.where(keep).select(name, "branch", "avg_rating").orderBy("avg_rating")


def rating_by_daypart(r: DataFrame) -> DataFrame:
    return _rating_by(r, day_part("time"), "time_of_day")


def rating_by_weekday(r: DataFrame) -> DataFrame:
    return _rating_by(r.where(F.col("date").isNotNull()), weekday_name("date"), "day_of_week")


def branch_month_summary(r: DataFrame) -> DataFrame:
    """Per branch and calendar month: sales, units, revenue, mean rating, top line."""
    per_line = r.where(F.col("date").isNotNull()).groupBy(
        "branch", month_start("date").alias("month_start"), line().alias("line")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum("total").alias("revenue"), F.sum("rating").alias("__rating_sum"),
        F.count("rating").alias("__rating_n"))
    # Largest rounded revenue first, then the alphabetically first line; NULL lines never win.
    rank_key = F.when(F.col("line").isNotNull() & F.col("revenue").isNotNull(),
                      F.struct(-F.round("revenue", 4), F.col("line")))
    return per_line.groupBy("branch", "month_start").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        (F.sum("__rating_sum") / F.sum("__rating_n")).alias("avg_rating"),
        F.min_by("line", rank_key).alias("top_line"))


def sales_report(enriched: DataFrame) -> DataFrame:
    """All descriptive questions answered from one enriched table, as one long table."""
    e = enriched
    return stack_report({
        "branch_cities": (branch_cities(e), ["branch", "city"]),
        "payment_counts": (payment_counts(e), ["payment"]),
        "line_counts": (line_counts(e), ["product_line"]),
        "monthly_revenue": (monthly_revenue(e), ["month_name"]),
        "top_cogs_month": (top_cogs_month(e), ["month_name"]),
        "top_line": (top_line(e), ["product_line"]),
        "top_city": (top_city(e), ["city"]),
        "top_tax_line": (top_tax_line(e), ["product_line"]),
        "line_evaluation": (line_evaluation(e), ["product_line"]),
        "busy_branches": (busy_branches(e), ["branch"]),
        "line_by_gender": (line_by_gender(e), []),
        "rating_by_line": (rating_by_line(e), ["product_line"]),
        "sales_by_time": (sales_by_time(e), ["time"]),
        "revenue_tax_by_type": (revenue_tax_by_type(e), ["customer_type"]),
        "type_counts": (type_counts(e), ["customer_type"]),
        "gender_counts": (gender_counts(e), ["branch", "gender"]),
        "rating_by_daypart": (rating_by_daypart(e), ["time_of_day", "branch"]),
        "rating_by_weekday": (rating_by_weekday(e), ["day_of_week", "branch"]),
    })


# ---------------------------------------------------------------- jobs (spark, base folder)

def _r(spark, base):
    return read_table(spark, base, "till_receipts")


def receipts_enrich_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    return store_enriched(_r(spark, base), path or lasting_folder(spark, "till_enriched", base))


def sales_report_job(spark, base):
    """Enrich once into a stored table, then answer every question from it."""
    return sales_report(receipts_enrich_job(spark, base))


def cities_job(spark, base):
    return distinct_values(_r(spark, base), F.col("city"), "city")


def product_lines_job(spark, base):
    return distinct_values(_r(spark, base), line(), "product_line")


def customer_types_job(spark, base):
    return distinct_values(_r(spark, base), F.col("customer_type"), "customer_type")


def payment_methods_job(spark, base):
    return distinct_values(_r(spark, base), F.col("payment"), "payment")


def sales_by_gender_job(spark, base):
    return sales_by_gender(_r(spark, base))


def branch_cities_job(spark, base):
    return branch_cities(_r(spark, base))


def payment_counts_job(spark, base):
    return payment_counts(_r(spark, base))


def line_counts_job(spark, base):
    return line_counts(_r(spark, base))


def monthly_revenue_job(spark, base):
    return monthly_revenue(_r(spark, base))


def top_cogs_month_job(spark, base):
    return top_cogs_month(_r(spark, base))


def top_line_job(spark, base):
    return top_line(_r(spark, base))


def top_city_job(spark, base):
    return top_city(_r(spark, base))


def top_tax_line_job(spark, base):
    return top_tax_line(_r(spark, base))


def line_evaluation_job(spark, base):
    return line_evaluation(_r(spark, base))


def busy_branches_job(spark, base):
    return busy_branches(_r(spark, base))


def line_by_gender_job(spark, base):
    return line_by_gender(_r(spark, base))


def rating_by_line_job(spark, base):
    return rating_by_line(_r(spark, base))


def sales_by_time_job(spark, base):
    return sales_by_time(_r(spark, base))


def revenue_tax_by_type_job(spark, base):
    return revenue_tax_by_type(_r(spark, base))


def type_counts_job(spark, base):
    return type_counts(_r(spark, base))


def gender_counts_job(spark, base):
    return gender_counts(_r(spark, base))


def rating_by_daypart_job(spark, base):
    return rating_by_daypart(_r(spark, base))


def rating_by_weekday_job(spark, base):
    return rating_by_weekday(_r(spark, base))


def branch_month_summary_job(spark, base):
    return branch_month_summary(_r(spark, base))
