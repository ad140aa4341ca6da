"""Reading input tables under their declared schemas.

A table named ``t`` lives at ``{base}/t.parquet`` (a file or a folder of part files).
Reading with the declared schema keeps types stable, lets Catalyst prune columns and
push filters into the Parquet scan, and avoids schema inference on huge inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]
