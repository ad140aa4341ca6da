"""Typed loads of delimited text delivered in batches (several files with a header).

Every field is read as text and then cast to the declared type with ``try_cast``, so a
value that does not parse becomes NULL instead of failing the whole load, and an empty
field is NULL.  All files are read by one distributed scan; no file passes through the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def text_schema(schema: StructType) -> StructType:
    """The same column names, all as nullable strings."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def cast_text(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to ``schema``; unreadable and empty values become NULL."""
    cols = []
    for f in schema.fields:
        raw = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(raw.alias(f.name))
        else:
            cols.append(F.when(F.trim(raw) != "", F.trim(raw).try_cast(f.dataType)).alias(f.name))
    return df.select(cols)


def load_typed(spark: SparkSession, paths: str | Sequence[str], schema: StructType,
               sep: str = ",", header: bool = True) -> DataFrame:
    """Load one or more delimited text files as a single table typed by ``schema``."""
    if isinstance(paths, str):
        paths = [paths]
    raw = (
        spark.read.schema(text_schema(schema))
        .option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(list(paths))
    )
    return cast_text(raw, schema)
