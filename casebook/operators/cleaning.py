"""Cleaning operators: retyping, filling from a group, splitting fields, recoding labels,
removing repeats and labelling ranges.  Each returns a new lazy DataFrame; chained,
they fuse into a single projection pipeline wherever no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.text import label_key, parse_decimal


def retype(df: DataFrame, types: dict[str, str], on_error: str = "null") -> DataFrame:
    """Convert columns to new types.  ``on_error="null"`` turns unreadable values into
    NULL (decimal text for numeric targets is matched strictly); ``"raise"`` fails.
    """
    cols = {}
    for name, t in types.items():
        c = F.col(name)
        if on_error == "raise":
            cols[name] = c.cast(t)
        elif t in ("double", "float") and dict(df.dtypes)[name] == "string":
            cols[name] = parse_decimal(c).cast(t)
        else:
            cols[name] = c.try_cast(t)
    return df.withColumns(cols)


def fill_from_group(df: DataFrame, keys: Sequence[str], col: str, pick: str = "min") -> DataFrame:
    """Fill NULLs in ``col`` from other rows with the same non-NULL key.

    The donor value per key is the smallest (``pick="min"``) or largest non-NULL value.
    Donors are aggregated per key before the join, so a busy key contributes one row
    and the pairing of every row with every sibling is never built.
    """
    keys = list(keys)
    agg = F.min(col) if pick == "min" else F.max(col)
    has_keys = F.col(col).isNotNull()
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    donors = df.where(has_keys).groupBy(*keys).agg(agg.alias("__donor"))
    out = df.join(donors, keys, "left")
    return out.withColumn(col, F.coalesce(F.col(col), F.col("__donor"))).drop("__donor").select(*df.columns)


def split_first(df: DataFrame, col: str, sep: str, names: tuple[str, str], trim: bool = False) -> DataFrame:
    """Split ``col`` at the first ``sep``: text before and after it.

    Without a separator the whole text is the first part and the second is NULL.
    """
    c = F.col(col)
    pos = F.instr(c, sep)
    head = F.when(pos > 0, F.substring_index(c, sep, 1)).otherwise(c)
    tail = F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.length(c)))
    if trim:
        head, tail = F.trim(head), F.trim(tail)
    return df.withColumns({names[0]: head, names[1]: tail})


def split_from_right(df: DataFrame, col: str, seps: Sequence[str], names: Sequence[str],
                     max_parts: int | None = None, trim: bool = False) -> DataFrame:
    """Split ``col`` at any of ``seps`` into right-aligned fields.

    ``names`` are filled from the last part leftwards: ``names[-1]`` gets the last part,
    ``names[-2]`` the one before it, and so on; missing parts are NULL.  With
    ``max_parts``, text that splits into more parts gives NULL in every field.
    """
    c = F.col(col)
    unified = c
    for s in seps[1:]:
        unified = F.replace(unified, F.lit(s), F.lit(seps[0]))
    parts = F.split(unified, re.escape(seps[0]), -1)
    cols = {}
    n = len(names)
    for i, name in enumerate(names):
        from_right = n - i
        v = F.when(F.size(parts) >= from_right, F.element_at(parts, -from_right))
        if max_parts is not None:
            v = F.when(F.size(parts) <= max_parts, v)
        cols[name] = F.trim(v) if trim else v
    return df.withColumns(cols)


def recode(df: DataFrame, col: str, mapping: dict[str, str]) -> DataFrame:
    """Standardize labels: values equal to a key (ignoring case and trailing spaces)
    become its value; other values pass through unchanged."""
    key = label_key(col)
    expr = None
    for k, v in mapping.items():
        cond = key == F.lit(k.lower().rstrip())
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return df.withColumn(col, expr.otherwise(F.col(col)) if expr is not None else F.col(col))


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key by ``order``; NULL keys group together.

    ``order`` should end in a unique column.  Unlike ``dropDuplicates`` the kept row is
    defined.  This sequences each key's rows in a window; when the order is a single
    column and a key may hold a large share of the rows, ``keep_first_by`` does the same
    in one partial aggregation.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def keep_first_by(df: DataFrame, keys: Sequence[str], by: str, largest: bool = False) -> DataFrame:
    """Keep, per key, the row with the smallest (or largest) ``by``; NULL keys group together.

    One aggregation with ``min_by``/``max_by`` over the whole row: it combines partially
    on every task before the shuffle, so a key repeated a million times costs one row
    per task, and no join back is needed.  ``by`` should be unique.
    """
    keys = list(keys)
    row = F.struct(*[F.col(c) for c in df.columns])
    pick = F.max_by(row, F.col(by)) if largest else F.min_by(row, F.col(by))
    kept = df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(pick.alias("__row"))
    return kept.select("__row.*")


def band(value: Column, bands: Sequence[tuple[str, object, object]], default: str | None = None) -> Column:
    """Label a value by inclusive ranges ``(label, low, high)``; the first match wins."""
    expr = None
    for label, lo, hi in bands:
        cond = value.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr
