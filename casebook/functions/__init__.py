"""Column expressions used across the analyses; all are built-in Spark expressions."""

from casebook.functions.arith import int_div, pct, ratio_pct
from casebook.functions.text import label_key, parse_decimal, rstrip

__all__ = [
    "int_div", "label_key",
    "parse_decimal", "pct", "ratio_pct", "rstrip",
]
