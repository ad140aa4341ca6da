"""Reusable table operators.  Each takes and returns lazy DataFrames."""

from casebook.operators.cleaning import (
    band, deduplicate, fill_from_group, keep_first_by, recode, retype, split_first, split_from_right,
)
from casebook.operators.hierarchy import flatten_hierarchy, tree_paths
from casebook.operators.metrics import (
    average_per_entity, count_by_category, penetration, percentiles, share_of_total,
)
from casebook.operators.ranking import above_average, extreme_rows, first_per_group, top_k
from casebook.operators.temporal import (
    nearest_to_anchor, running_total, state_as_of, time_between, transitions,
)

__all__ = [
    "above_average", "average_per_entity", "band", "count_by_category", "deduplicate", "extreme_rows",
    "fill_from_group", "first_per_group", "flatten_hierarchy", "keep_first_by", "nearest_to_anchor",
    "penetration", "percentiles", "recode", "retype", "running_total", "share_of_total",
    "split_first", "split_from_right", "state_as_of", "time_between", "top_k", "transitions",
    "tree_paths",
]
