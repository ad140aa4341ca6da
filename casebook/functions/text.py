"""Text expressions: normalised labels, measures stored as text, pattern matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits, optional fraction, and
# surrounding spaces.
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rstrip(c: str | Column) -> Column:
    """Remove trailing spaces, so ``'Snacks '`` and ``'Snacks'`` compare equal."""
    return F.rtrim(_col(c))


def label_key(c: str | Column) -> Column:
    """Lower-cased text without trailing spaces: how free-typed labels are compared."""
    return F.lower(F.rtrim(_col(c)))


def parse_decimal(c: str | Column) -> Column:
    """Double value of decimal text; NULL for NULL, empty or unreadable text."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.regexp_replace(c, r"^\s+|\s+$", "").try_cast("double"))
