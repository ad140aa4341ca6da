"""Sampling a corpus so that its sources, languages and topics get target shares.

The tokens of each combination of source, language and topic (a cell) are counted once.
Iterative proportional fitting then rakes the cells' weights: scale them so that each
source has its target share, then each language, then each topic, and again until all three
hold.  A document stays with its cell's weight over the cell's tokens as its probability.
Scarce categories are taken whole and don't limit the sample; missed targets are logged.
Only the cell table is iterated over; its size depends on the number of combinations, not of
documents.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.storage import stored

MARGINS = ("source", "lang", "topic")
# Without given targets a share is raised to this power, which lifts rare categories.
TEMPERATURE = 0.7
# Without a token budget the sample is so large that categories with this part of all tokens
# may run short, times FILL.
SCARCE = 0.05
FILL = 0.95
# A category is reported when it gets less than this part of its target.
REACHED = 0.99
MOST_REPORTED = 20
ROUNDS_PER_WRITE = 4
MAX_WRITES = 25
TOLERANCE = 1e-4
SEED = 42

log = logging.getLogger(__name__)


def text_form(text: Column) -> Column:
    """The form of a text, for corpora without topics: ``table``, ``dialogue``, ``list`` or ``prose``."""
    return (F.when(F.contains(text, F.lit(" | ")), "table").when(F.contains(text, F.lit("?")), "dialogue")
            .when(F.contains(text, F.lit("\n- ")), "list").otherwise("prose"))


def _targets(cells: DataFrame, margin: str, given: Mapping[str, float] | None) -> DataFrame:
    """``value, tokens, target, most``: each category's share of the sample, adding up to one, and
    the largest sample for which its tokens suffice."""
    present = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("tokens").alias("tokens"))
    if given is None:
        wanted = present.withColumn("wish", F.pow("tokens", F.lit(TEMPERATURE)))
    else:
        wishes = cells.sparkSession.createDataFrame([(name, float(wish)) for name, wish in given.items()], "name string, wish double")
        wanted = present.join(wishes, F.col("value") == F.col("name"))
    total = wanted.agg(F.sum("wish")).first()[0]
    if not total:
        raise ValueError(f"no token of the corpus has a {margin} with a target")
    return wanted.select("value", "tokens", (F.col("wish") / total).alias("target"), (F.col("tokens") * total / F.col("wish")).alias("most"))


def _reachable(wanted: DataFrame, size: float) -> DataFrame:
    """Add ``share``: all that there is of a category too scarce for its target, while the others
    grow alike to fill the sample."""
    factor = 1.0
    while True:
        whole = F.col("target") * factor >= F.col("tokens") / size
        taken, rest = wanted.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("target")))).first()
        grown = (1 - (taken or 0) / size) / rest if rest else factor
        if grown <= factor * (1 + 1e-9):
            return wanted.withColumn("share", F.least(F.col("target") * factor, F.col("tokens") / size))
        factor = grown


def _report_missed(cells: DataFrame) -> None:
    for m in MARGINS:
        shares = cells.groupBy(m).agg(F.sum("weight").alias("share"), F.first(f"{m}_wish").alias("target"))
        missed = shares.where(F.col("share") < REACHED * F.col("target")).orderBy(F.desc(F.col("target") - F.col("share")))
        for value, share, target in missed.limit(MOST_REPORTED).collect():
            log.warning("%s %r has %.3g of the sample, below its target of %.3g", m, value, share, target)


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, budget: int | None = None) -> DataFrame:
    """Add each cell's ``probability`` to ``cells`` (``source, lang, topic, tokens``).

    ``targets`` maps a margin to the shares of its categories; a category that isn't named is
    left out, and a margin that isn't named gets tempered shares.  No probability exceeds one,
    so where targets ask for more of a cell than there is, all of it is taken and the other
    cells make up for it.  ``budget`` is the size of the sample in tokens; without one the
    categories that hold most tokens set it.  Categories that miss their target are logged.
    """
    for margin, wishes in (targets or {}).items():
        cells = cells.where(F.col(margin).isin([category for category, wish in wishes.items() if wish > 0]))
    wanted = {m: stored(_targets(cells, m, (targets or {}).get(m)), "targets") for m in MARGINS}
    size = budget or FILL * min(w.agg(F.percentile("most", F.lit(SCARCE), F.col("tokens"))).first()[0] for w in wanted.values())
    size = float(min(size, cells.agg(F.sum("tokens")).first()[0]))
    for m in MARGINS:
        reachable = _reachable(wanted[m], size).select("value", F.col("target").alias(f"{m}_wish"), F.col("share").alias(f"{m}_target"))
        cells = cells.join(reachable, F.col(m).eqNullSafe(F.col("value"))).drop("value")
    cells = stored(cells.withColumn("weight", F.col("tokens") / F.lit(size)), "cells")
    share = {m: F.sum("weight").over(Window.partitionBy(m)) for m in MARGINS}
    for _ in range(MAX_WRITES):
        cells = cells.withColumn("before", F.col("weight"))
        for _ in range(ROUNDS_PER_WRITE):
            for m in MARGINS:
                scaled = F.when(F.col(f"{m}_target") > 0, F.col("weight") * F.col(f"{m}_target") / share[m]).otherwise(0.0)
                cells = cells.withColumn("weight", F.least(F.coalesce(scaled, F.lit(0.0)), F.col("tokens") / F.lit(size)))
        cells = stored(cells, "cells")
        off = F.greatest(*[F.abs(share[m] - F.col(f"{m}_target")) for m in MARGINS])
        moved = F.abs(F.col("weight") - F.col("before"))
        off, moved = cells.select(off.alias("off"), moved.alias("moved")).agg(F.max("off"), F.max("moved")).first()
        if off < TOLERANCE or moved < TOLERANCE / 100:
            break
    _report_missed(cells)
    return cells.select(*MARGINS, "tokens", F.least(F.lit(1.0), F.col("weight") * size / F.col("tokens")).alias("probability"))


def mixed(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, topic: Column | None = None,
          budget: int | None = None) -> DataFrame:
    """A sample of ``docs`` in which sources, languages and topics have their target shares.

    Returns the sampled rows as ``document`` (a struct of their columns) with ``source``, ``lang``,
    ``topic``, ``tokens`` and ``probability``.  Tokens are counted as words.  NULL is a category like
    others.  Texts without words weigh nothing and are kept with their cell's probability, or
    left out where the whole cell weighs nothing.  Repeated rows are kept or left out together.
    ``budget`` is the wanted number of tokens; see ``rake`` for what happens without one.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"), (text_form(F.col("text")) if topic is None else topic).cast("string").alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
        ((F.xxhash64(F.lit(SEED), "doc_id", "text").bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))).alias("draw"))
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "cells")
    if cells.isEmpty():
        return rows.where("false").drop("draw").withColumn("probability", F.lit(0.0))
    chances = rake(cells, targets, budget).select(*[F.col(m).alias(f"{m}_of_cell") for m in MARGINS], "probability")
    same = [F.col(m).eqNullSafe(F.col(f"{m}_of_cell")) for m in MARGINS]
    return rows.join(chances, same).where("draw < probability").select("document", *MARGINS, "tokens", "probability")


def mixed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled to tempered shares of source, language and text form."""
    return mixed(spark.read.parquet(f"{folder}/documents.parquet")).select("document.doc_id", *MARGINS, "tokens", "probability")
