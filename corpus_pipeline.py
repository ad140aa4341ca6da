"""A raw corpus turned into training data, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``: the session, the documents that the stage before
kept, and the folder with the tables ``documents``, ``labels`` and ``benchmark``.  ``run`` applies
them in order and writes every result, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.llm.decontamination import drop_contaminated
from casebook.llm.mixing import mixed
from casebook.llm.near_copies import drop_near_copies
from casebook.llm.storage import stored
from casebook.llm.token_store import token_index_of
from casebook.llm.toxicity import drop_toxic, fit_on_training_fold


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are more likely toxic than not, by a model of the labelled ones."""
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_toxic(docs, fit_on_training_fold(labelled, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark question."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def to_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and text forms get their target shares."""
    return mixed(docs).select("document.*")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of the documents and return where each document's ids lie."""
    return token_index_of(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("target mix", to_target_mix),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
