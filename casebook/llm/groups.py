"""Connected groups of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.storage import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """Group the nodes that the links connect, directly or through others.

    ``links`` holds pairs of ``long`` nodes in its columns ``a`` and ``b``; direction,
    repeats, loops and pairs with a NULL do not matter.  Returns ``node, root`` for every
    node with a link, ``root`` being the smallest node of its group.

    Alternates two steps until nothing changes: each node hands its larger neighbours to
    its smallest one, then its smaller neighbours too.  Every step is an aggregation and
    a join, so a node with very many links is never gathered in one place, and the number
    of rounds grows with the logarithm of the group's size.
    """
    current = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    before = None
    while (now := current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()) != before:
        before = now
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        outer = (both.where("b > a").join(least, F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = outer.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        inner = (outer.join(least, F.col("a") == F.col("node")).where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        current = stored(inner.union(least.select("node", "m")).distinct(), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b").distinct())


def square_tiles(rows: DataFrame, key: str, value: str, most: int) -> DataFrame:
    """Spread the comparisons within large groups of ``rows`` over several tasks.

    Rows with the same ``key`` are to be compared, each ``home`` row with all.  A group of over
    ``most`` rows is dealt onto a square of tiles, its homes by row and all its members by
    column, so that each pair meets in exactly one tile.  Adds ``tile``, and ``is_home`` and
    ``is_visitor``, which say what the row is there.
    """
    sides = stored(rows.groupBy(key).count().where(F.col("count") > most)
                   .select(key, F.ceil(F.col("count") / most).alias("side")), "tile-sides")
    tiles = """
        CASE WHEN side IS NULL THEN array(named_struct('tile', 0L, 'is_home', home, 'is_visitor', true))
        ELSE concat(
            transform(sequence(0L, side - 1L), i -> named_struct('tile', i * side + slot, 'is_home', false, 'is_visitor', true)),
            CASE WHEN home THEN transform(sequence(0L, side - 1L), i -> named_struct('tile', slot * side + i, 'is_home', true, 'is_visitor', false))
                 ELSE array() END)
        END"""
    dealt = rows.join(sides, key, "left").withColumn("slot", F.expr(f"pmod(xxhash64({value}), side)"))
    return dealt.select(*rows.columns, F.expr(f"inline({tiles})"))
