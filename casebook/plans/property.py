"""Property sales: cleaning raw sale records and auditing missing addresses.

The cleaning job is one lazy plan: convert the sale date, fill missing addresses from
the parcel's other sales, remove sales entered twice, split addresses into parts and
standardise the vacancy flag.  Fill donors are aggregated per parcel before they are
joined back, and repeats are removed with one aggregation, so the busiest parcel (a
condo tower) is combined on every task rather than gathered on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from casebook.operators.cleaning import fill_from_group, keep_first_by, recode, split_first, split_from_right
from casebook.session import lasting_folder
from casebook.sources.schemas import declare
from casebook.sources.store import publish
from casebook.sources.tables import read_table

CLEAN_SCHEMA = declare(
    ("unique_id", "bigint"), ("parcel_id", "string"), ("land_use", "string"),
    ("sale_price", DecimalType(18, 2)),
    ("legal_reference", "string"), ("sold_as_vacant", "string"), ("owner_name", "string"), ("acreage", "double"),
    ("land_value", "bigint"), ("building_value", "bigint"), ("total_value", "bigint"), ("year_built", "int"),
    ("bedrooms", "int"), ("sale_date_converted", "date"), ("property_split_address", "string"),
    ("property_split_city", "string"), ("owner_split_address", "string"), ("owner_split_city", "string"),
    ("owner_split_state", "string"),
)

# Columns that identify a sale entered twice under different ids.
REPEAT_KEY = ("parcel_id", "property_address", "sale_price", "sale_date", "legal_reference")
VACANCY_LABELS = {"y": "Yes", "n": "No"}


# ---------------------------------------------------------------- cleaning steps

def convert_sale_date(sales: DataFrame) -> DataFrame:
    """Add ``sale_date_converted``: the calendar date of the sale timestamp."""
    return sales.withColumn("sale_date_converted", F.to_date("sale_date"))


def fill_address(sales: DataFrame) -> DataFrame:
    """Fill a missing address with the smallest address among the parcel's other sales."""
    return fill_from_group(sales, ["parcel_id"], "property_address", pick="min")


def remove_repeats(sales: DataFrame) -> DataFrame:
    """Keep the lowest ``unique_id`` among sales equal in parcel, address, price, date and
    deed (NULLs equal)."""
    return keep_first_by(sales, REPEAT_KEY, "unique_id")


def split_property_address(sales: DataFrame) -> DataFrame:
    """Add the street and town: text before and after the first comma, untrimmed."""
    return split_first(sales, "property_address", ",", ("property_split_address", "property_split_city"))


def split_owner_address(sales: DataFrame) -> DataFrame:
    """Add the owner's street, town and state: commas become dots and the text is cut at
    dots, read from the right; more than four parts give NULL in all three."""
    df = sales.withColumn("__owner", F.replace(F.col("owner_address"), F.lit(","), F.lit(".")))
    df = split_from_right(df, "__owner", ["."], ["owner_split_address", "owner_split_city", "owner_split_state"],
                          max_parts=4)
    return df.drop("__owner")


def recode_vacancy(sales: DataFrame) -> DataFrame:
    """``y`` becomes Yes and ``n`` No, ignoring case and trailing spaces; others stay."""
    return recode(sales, "sold_as_vacant", VACANCY_LABELS)


def clean_sales(sales: DataFrame) -> DataFrame:
    """The cleaned sales table (lazy).  The fill runs before repeats are removed, since
    two entries of one sale may differ only in a missing address."""
    df = convert_sale_date(sales)
    df = fill_address(df)
    df = remove_repeats(df)
    df = split_property_address(df)
    df = split_owner_address(df)
    df = recode_vacancy(df)
    return df.select(*CLEAN_SCHEMA.fieldNames())


def store_clean_sales(sales: DataFrame, path: str) -> DataFrame:
    """Clean ``sales``, store the result once at ``path`` and return the stored rows."""
    return publish(clean_sales(sales), path, CLEAN_SCHEMA)


def address_donors(sales: DataFrame) -> DataFrame:
    """Every (address-less sale, other sale of the same parcel) pair.

    The output is quadratic per parcel by definition; it is an equi-join on the parcel
    (adaptive execution splits a skewed parcel's partition) with an id residual.
    """
    a = sales.where(F.col("property_address").isNull() & F.col("parcel_id").isNotNull()).select(
        F.col("parcel_id"), F.col("property_address"), F.col("unique_id").alias("__a_id"))
    b = sales.where(F.col("parcel_id").isNotNull()).select(
        F.col("parcel_id").alias("donor_parcel_id"), F.col("property_address").alias("donor_address"),
        F.col("unique_id").alias("__b_id"))
    pairs = a.join(b, (a["parcel_id"] == b["donor_parcel_id"]) & (a["__a_id"] != b["__b_id"]), "inner")
    return pairs.select("parcel_id", "property_address", "donor_parcel_id", "donor_address")


def vacant_spellings(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sold_as_vacant").agg(F.count(F.lit(1)).alias("sales"))


def parcel_fill_audit(sales: DataFrame) -> DataFrame:
    """Per parcel with a missing address: how many are missing, how many distinct
    addresses could fill them, the one that would, and whether the fill is consistent."""
    per = sales.where(F.col("parcel_id").isNotNull()).groupBy("parcel_id").agg(
        F.count_if(F.col("property_address").isNull()).alias("missing"),
        F.count_distinct("property_address").alias("donors"),
        F.min("property_address").alias("fill_address"))
    status = (F.when(F.col("donors") == 0, F.lit("unfillable"))
               .when(F.col("donors") > 1, F.lit("conflicting")).otherwise(F.lit("fillable")))
    return per.where(F.col("missing") > 0).select("parcel_id", "missing", "donors", "fill_address",
                                                  status.alias("status"))


# ---------------------------------------------------------------- jobs (spark, base folder)

def sales_clean_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    return store_clean_sales(read_table(spark, base, "property_sales"), path or lasting_folder(spark, "sales_clean", base))


def sale_date_job(spark, base):
    return convert_sale_date(read_table(spark, base, "property_sales")).select("sale_date", "sale_date_converted")


def fill_address_job(spark, base):
    return fill_address(read_table(spark, base, "property_sales"))


def split_property_job(spark, base):
    return split_property_address(read_table(spark, base, "property_sales"))


def split_owner_job(spark, base):
    return split_owner_address(read_table(spark, base, "property_sales"))


def recode_vacant_job(spark, base):
    return recode_vacancy(read_table(spark, base, "property_sales"))


def deduplicate_job(spark, base):
    return remove_repeats(read_table(spark, base, "property_sales"))


def address_donors_job(spark, base):
    return address_donors(read_table(spark, base, "property_sales"))


def vacant_spellings_job(spark, base):
    return vacant_spellings(read_table(spark, base, "property_sales"))


def parcel_fill_audit_job(spark, base):
    return parcel_fill_audit(read_table(spark, base, "property_sales"))
