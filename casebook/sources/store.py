"""Stored tables: typed writes that replace earlier output without deleting it.

A stored table is a folder whose subfolders ``v=<n>`` each hold one complete Parquet
write.  Writing adds the next version; reading takes the highest version whose write
finished (Spark leaves a ``_SUCCESS`` marker only then).  A rerun therefore replaces
what readers see instead of appending to it, a failed or interrupted write is never
read, and nothing is removed: old versions can be expired by whoever owns the folder.
A retry of an interrupted write of version ``n`` goes to ``v=<n>.<k>`` beside it.

Streaming sinks pass their micro-batch id as the version, which makes a replayed batch
a no-op and so gives exactly-once results across restarts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.session import exists, list_dir

_PREFIX = "v="


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order; missing columns fail."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _parse(name: str) -> tuple[int, int] | None:
    m = re.fullmatch(r"v=(\d+)(?:\.(\d+))?", name)
    return (int(m.group(1)), int(m.group(2) or 0)) if m else None


def _folders(spark: SparkSession, path: str) -> dict[tuple[int, int], str]:
    return {key: name for name in list_dir(spark, path) if (key := _parse(name)) is not None}


def _finished(spark: SparkSession, path: str) -> dict[int, str]:
    """Finished folder per version number (the latest retry wins)."""
    out: dict[int, str] = {}
    for (n, _k), name in sorted(_folders(spark, path).items()):
        if exists(spark, f"{path}/{name}/_SUCCESS"):
            out[n] = name
    return out


def versions(spark: SparkSession, path: str) -> list[int]:
    """Finished versions of the table at ``path``, oldest first."""
    return sorted(_finished(spark, path))


def latest_version(spark: SparkSession, path: str) -> int | None:
    found = versions(spark, path)
    return found[-1] if found else None


def write_table(df: DataFrame, path: str, version: int | None = None,
                partition_by: list[str] | None = None) -> int:
    """Write ``df`` as a new version of the table at ``path`` and return its number.

    With ``version`` given (a streaming batch id), an already finished version of that
    number is left as it is, so replaying a batch changes nothing.
    """
    spark = df.sparkSession
    folders = _folders(spark, path)
    if version is None:
        version = max((n for n, _k in folders), default=-1) + 1
    elif version in _finished(spark, path):
        return version
    retry = max((k + 1 for n, k in folders if n == version), default=0)
    target = f"{path}/{_PREFIX}{version}" + (f".{retry}" if retry else "")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return version


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None,
                version: int | None = None) -> DataFrame:
    """Read the latest (or a given) finished version of a stored table."""
    if version is None:
        version = latest_version(spark, path)
    name = _finished(spark, path).get(version) if version is not None else None
    if name is None:
        raise FileNotFoundError(f"no finished version of a stored table under {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path}/{name}")


def publish(df: DataFrame, path: str, schema: StructType, view: str | None = None,
            mode: str = "overwrite") -> DataFrame:
    """Store ``df`` under a declared schema, read it back, and optionally expose a view.

    ``mode="overwrite"`` makes the new version hold exactly ``df``; ``mode="append"``
    makes it hold the previous version's rows followed by ``df``'s.  Either way earlier
    versions stay untouched.  The returned DataFrame reads the stored rows, so later
    steps start from storage rather than recomputing the lineage that produced them.
    """
    spark = df.sparkSession
    rows = conform(df, schema)
    if mode == "append":
        last = latest_version(spark, path)
        if last is not None:
            rows = read_stored(spark, path, schema, last).unionByName(rows)
    elif mode != "overwrite":
        raise ValueError(f"unknown mode {mode!r}")
    version = write_table(rows, path)
    stored = read_stored(spark, path, schema, version)
    if view:
        stored.createOrReplaceTempView(view)
    return stored
