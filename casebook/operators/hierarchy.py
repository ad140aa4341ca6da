"""Trees stored as adjacency lists (``id``, ``parent_id``).

``tree_paths`` finds every node's root, depth and path by pointer jumping: each round
joins the node table with itself so that every node's known ancestor chain doubles in
length.  A walk of up to ``max_steps`` links therefore needs only about
``log2(max_steps)`` joins, whatever the tree's shape, and every round is a distributed
equi-join; lineage is cut after each round with ``checkpoint()``, and the rounds stop
as soon as every walk has ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import ensure_checkpoint_dir


def flatten_hierarchy(nodes: DataFrame, leaf_filter, levels: Sequence[str], id_col: str = "id",
                   parent_col: str = "parent_id", text_col: str = "level_text") -> DataFrame:
    """One row per selected leaf with its ancestors as columns, for a fixed depth.

    ``levels`` names the levels from the leaf upwards, e.g. ``("style", "segment",
    "category")``: the result has ``{level}_id`` and ``{level}_name`` for each, and a
    leaf whose chain is shorter drops.
    """
    cur = nodes.where(leaf_filter).select(
        F.col(id_col).alias(f"{levels[0]}_id"), F.col(text_col).alias(f"{levels[0]}_name"),
        F.col(parent_col).alias("__up"))
    for level in levels[1:]:
        up = nodes.select(F.col(id_col).alias("__up"), F.col(text_col).alias(f"{level}_name"),
                          F.col(parent_col).alias("__next"), F.col(id_col).alias(f"{level}_id"))
        cur = cur.join(up, "__up", "inner").drop("__up").withColumnRenamed("__next", "__up")
    return cur.drop("__up")


def tree_paths(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id",
               text_col: str = "level_text", sep: str = " > ", max_steps: int = 100) -> DataFrame:
    """Root, depth and root-to-node path of every node.

    A walk follows parent links until a node whose parent is NULL or names no node.
    ``depth`` counts the links taken (0 for a root); ``path`` joins the texts from the
    root down.  Nodes on a cycle, or whose walk exceeds ``max_steps`` links, get NULL
    root, depth and path.  ``leaf`` is true when no node names the node as its parent.
    Returns ``id, root_id, depth, path, leaf`` plus the other columns of ``nodes``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    base = nodes.select(F.col(id_col).alias("__id"), F.col(parent_col).alias("__pid"),
                        F.col(text_col).alias("__text"))
    # A parent link counts only when the parent is a node.
    known = base.select(F.col("__id").alias("__pid"), F.lit(True).alias("__pok")).distinct()
    linked = (base.join(known, "__pid", "left")
                  .select("__id", F.when(F.col("__pok"), F.col("__pid")).alias("__up"), "__text"))
    # State: top = highest node reached, up = its valid parent (NULL once a root is
    # reached), steps = links taken, path = texts from top down to the node.
    state = linked.select(F.col("__id").alias("id"), F.col("__id").alias("top"), F.col("__up").alias("up"),
                          F.lit(0).alias("steps"), F.col("__text").alias("path"), F.lit(False).alias("bad"))
    reach = 0
    while reach <= max_steps:
        other = state.select(F.col("id").alias("o_id"), F.col("top").alias("o_top"), F.col("up").alias("o_up"),
                             F.col("steps").alias("o_steps"), F.col("path").alias("o_path"),
                             F.col("bad").alias("o_bad"))
        j = state.join(other, state["up"] == other["o_id"], "left")
        move = F.col("up").isNotNull() & ~F.col("bad")
        steps = F.when(move, F.col("steps") + 1 + F.col("o_steps")).otherwise(F.col("steps"))
        bad = F.col("bad") | (move & (F.col("o_bad") | (steps > max_steps)))
        state = j.select(
            "id",
            F.when(move, F.col("o_top")).otherwise(F.col("top")).alias("top"),
            F.when(move, F.col("o_up")).otherwise(F.col("up")).alias("up"),
            steps.alias("steps"),
            F.when(bad, F.lit(None).cast("string"))
             .when(move, F.concat(F.col("o_path"), F.lit(sep), F.col("path")))
             .otherwise(F.col("path")).alias("path"),
            bad.alias("bad"),
        ).checkpoint()
        reach = 2 * reach + 1
        # Stop once every walk has ended (a root reached or marked bad).
        if state.where(F.col("up").isNotNull() & ~F.col("bad")).isEmpty():
            break
    parents = base.where(F.col("__pid").isNotNull()).select(F.col("__pid").alias("__p")).distinct()
    done = ~F.col("bad") & F.col("up").isNull()
    result = (state.join(parents, state["id"] == parents["__p"], "left")
                   .select("id",
                           F.when(done, F.col("top")).alias("root_id"),
                           F.when(done, F.col("steps")).alias("depth"),
                           F.when(done, F.col("path")).alias("path"),
                           F.col("__p").isNull().alias("leaf")))
    return nodes.join(result.withColumnRenamed("id", id_col), id_col, "inner")
