"""Exact integer arithmetic that matches how the analyses define their figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: str | Column, b: str | Column) -> Column:
    """Integer quotient truncated toward zero; NULL when ``b`` is 0 or either is NULL."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a.cast("long"), b.cast("long")))



def exact_sum(value: str | Column) -> Column:
    """Sum of floating-point amounts as a double that doesn't depend on the order of adding.

    Amounts are added as decimals with ten places, so summing the same rows again, dealt
    over other tasks, gives the very same number.
    """
    return F.sum(_col(value).cast("decimal(38,10)")).cast("double")


def pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    part, whole = _col(part), _col(whole)
    return F.when(whole != 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))



def ratio_pct(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100`` as a double; NULL when ``den`` is 0 or a term is NULL."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double") * 100.0)
