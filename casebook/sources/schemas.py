"""Declared schemas of the input tables, one ``StructType`` each.

Every column is nullable: the raw tables promise little, and the jobs handle NULLs
explicitly.  Times without a zone are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


_SIMPLE = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "long": LongType(),
    "double": DoubleType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
}


def declare(*fields: tuple[str, object]) -> StructType:
    """A schema of nullable fields from ``(name, type)`` pairs; types may be simple names."""
    return StructType([StructField(name, _SIMPLE[t] if isinstance(t, str) else t, True) for name, t in fields])


_schema = declare


S, I, L, D, DT, TS = StringType(), IntegerType(), LongType(), DoubleType(), DateType(), TimestampNTZType()

PROPERTY_SALES = _schema(
    ("unique_id", L), ("parcel_id", S), ("land_use", S), ("property_address", S), ("sale_date", TS),
    ("sale_price", DecimalType(18, 2)), ("legal_reference", S), ("sold_as_vacant", S), ("owner_name", S),
    ("owner_address", S), ("acreage", D), ("tax_district", S), ("land_value", L), ("building_value", L),
    ("total_value", L), ("year_built", I), ("bedrooms", I),
)

TILL_RECEIPTS = _schema(
    ("invoice_id", S), ("branch", S), ("city", S), ("customer_type", S), ("gender", S), ("product_line", S),
    ("unit_price", D), ("quantity", I), ("tax_5", D), ("total", D), ("date", DT), ("time", S), ("payment", S),
    ("cogs", D), ("gross_margin_percentage", D), ("gross_income", D), ("rating", D),
)

CASE_REPORTS = _schema(
    ("iso_code", S), ("continent", S), ("location", S), ("date", DT), ("population", L),
    ("total_cases", S), ("new_cases", S), ("total_deaths", S), ("new_deaths", S),
)

VACCINATION_REPORTS = _schema(
    ("iso_code", S), ("continent", S), ("location", S), ("date", DT), ("new_vaccinations", D),
    ("people_fully_vaccinated", D),
)

PLAN_CATALOG = _schema(("plan_id", I), ("plan_name", S), ("price", DecimalType(5, 2)))
PLAN_EVENTS = _schema(("customer_id", L), ("plan_id", I), ("start_date", DT))

BANK_REGIONS = _schema(("region_id", I), ("region_name", S))
NODE_ASSIGNMENTS = _schema(
    ("customer_id", L), ("region_id", I), ("node_id", I), ("start_date", DT), ("end_date", DT),
)
LEDGER_ENTRIES = _schema(
    ("customer_id", L), ("txn_date", DT), ("txn_type", S), ("txn_amount", I), ("loaded_at", TS),
)

PRODUCT_TREE = _schema(("id", I), ("parent_id", I), ("level_text", S), ("level_name", S))
STYLE_PRICES = _schema(("id", I), ("product_id", S), ("price", I))
BASKET_LINES = _schema(
    ("prod_id", S), ("qty", I), ("price", I), ("discount", I), ("member", S), ("txn_id", S),
    ("start_txn_time", TS),
)

# Shared order-processing tables, read by the loyalty and music-store stand-ins.
REGION = _schema(("r_regionkey", I), ("r_name", S))
NATION = _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I))
CUSTOMER = _schema(
    ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S),
)
SUPPLIER = _schema(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D))
PART = _schema(
    ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I), ("p_retailprice", D),
)
ORDERS = _schema(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D), ("o_orderdate", TS),
    ("o_orderpriority", S),
)
LINEITEM = _schema(
    ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", D),
    ("l_extendedprice", D), ("l_discount", D), ("l_tax", D), ("l_returnflag", S), ("l_linestatus", S),
    ("l_shipdate", TS),
)

SCHEMAS: dict[str, StructType] = {
    "property_sales": PROPERTY_SALES,
    "till_receipts": TILL_RECEIPTS,
    "case_reports": CASE_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "plan_catalog": PLAN_CATALOG,
    "plan_events": PLAN_EVENTS,
    "bank_regions": BANK_REGIONS,
    "node_assignments": NODE_ASSIGNMENTS,
    "ledger_entries": LEDGER_ENTRIES,
    "product_tree": PRODUCT_TREE,
    "style_prices": STYLE_PRICES,
    "basket_lines": BASKET_LINES,
    "region": REGION,
    "nation": NATION,
    "customer": CUSTOMER,
    "supplier": SUPPLIER,
    "part": PART,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}
