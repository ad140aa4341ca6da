"""Session-level helpers: a shared workspace folder for stored tables and checkpoints.

Jobs that store tables or cut lineage need a folder every executor can reach.  On a
cluster that folder is the one named by ``spark.checkpoint.dir``; the library reads it
from the session.  Only when the session names none (a local test run) does it use a
folder in the session's warehouse and register it as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

_WORKSPACE_CONF = "casebook.workspace.dir"


def _conf_get(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def workspace_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for stored tables and checkpoints.

    Order of lookup: ``casebook.workspace.dir``, the context's checkpoint directory,
    ``spark.checkpoint.dir``.  When all are unset it is a folder in the session's warehouse,
    which executors share as well, and becomes the checkpoint directory.
    """
    root = _conf_get(spark, _WORKSPACE_CONF)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or _conf_get(spark, "spark.checkpoint.dir")
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/casebook-workspace"
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    root = root.rstrip("/")
    spark.conf.set(_WORKSPACE_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory and return it."""
    workspace_root(spark)
    return spark.sparkContext.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the workspace for one run of a job."""
    return f"{workspace_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the workspace where job ``name`` keeps its results for the tables in
    ``source``.  It is the same in every run, so a rerun replaces the job's earlier output and a
    restarted stream goes on where it stopped."""
    return f"{workspace_root(spark)}/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and the path in its form.  A path without a scheme
    means the cluster's default file system, as it does to Spark's readers and writers."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that Spark reads the path from."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isFile())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hadoop_path = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


# Settings the jobs are designed around on a large cluster: adaptive execution re-plans
# at every shuffle (coalescing small partitions, splitting skewed join partitions and
# turning joins into broadcasts when a side proves small at run time); shuffles start
# wide and are coalesced toward the advisory size; large streaming state lives in
# RocksDB instead of executor heap.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_scale_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> dict[str, str]:
    """Set ``SCALE_SETTINGS`` (updated by ``overrides``) where the session has no value
    of its own; returns what was set.  Call it before starting streaming jobs, whose
    state layout is fixed at their first start."""
    wanted = {**SCALE_SETTINGS, **(overrides or {})}
    applied = {}
    for key, value in wanted.items():
        if _conf_get(spark, key) is None or (overrides and key in overrides):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
