"""Stacking several result tables into one long report table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("question", "item", "metric", "value")


def stack_report(sections: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One long table ``question, item, metric, value`` from several result tables.

    ``sections`` maps a question name to its result and the columns identifying a row
    (joined with ``|`` into ``item``).  Every other column becomes one ``metric`` row,
    its value as text.  Sections are combined with ``unionByName``, so the report is a
    single job whose parts share scans and exchanges where Spark can reuse them.
    """
    parts = []
    for question, (df, keys) in sections.items():
        keys = list(keys)
        item = (F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
                if keys else F.lit(""))
        metrics = [c for c in df.columns if c not in keys]
        if not metrics:
            parts.append(df.select(F.lit(question).alias("question"), item.alias("item"),
                                   F.lit("present").alias("metric"), F.lit("1").alias("value")))
            continue
        stacked = F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics]))
        parts.append(df.select(F.lit(question).alias("question"), item.alias("item"), stacked.alias("__m"))
                       .select("question", "item", "__m.metric", "__m.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
