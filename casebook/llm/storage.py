"""Intermediate tables in the cluster's shared workspace.

A written table cuts lineage, survives lost executors, and gives the planner its true
size, so joins with it are broadcast only when it really is small.
"""

from __future__ import annotations

import gc
import sys
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from casebook.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the workspace and return it as read from there."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files of finished jobs now.

    It does so once their plans are collected as garbage, which with a roomy driver may come
    only after several more jobs have filled the executors' disks.  The latest plan stays in use
    until another job has run, so a tiny one follows.
    """
    for _ in range(2):
        gc.collect()
        spark.range(1).count()
        spark.sparkContext._jvm.System.gc()


def remembered(name: str) -> dict:
    """A dictionary that a worker process keeps from one task to the next.

    Functions sent to the executors bring new globals with every task, so it hangs on a module
    of its own.  It may be empty at any time and must hold nothing that can't be made again.
    """
    memory = sys.modules.setdefault("_casebook_worker_memory", ModuleType("_casebook_worker_memory"))
    return memory.__dict__.setdefault(name, {})


def forget() -> None:
    """Empty all that this worker process remembers.  An operator that needs the room calls it as
    its task begins, since the process may have worked for another operator before."""
    for value in vars(sys.modules.get("_casebook_worker_memory", ModuleType("empty"))).values():
        if isinstance(value, dict):
            value.clear()
