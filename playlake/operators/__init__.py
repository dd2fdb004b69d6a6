"""Reusable DataFrame operators: filters, top rows per key, bag unions, sketches."""

from playlake.operators.core import (
    all_not_null,
    duplicate_key_count,
    explode_values,
    label_rank,
    latest_per_key,
    median_per_key,
    order_by_labels,
    top_per_key,
    union_all,
)
from playlake.operators.sketch import (
    DEFAULT_LG_K,
    distinct_sketch,
    merge_sketches,
    sketch_estimate,
)

__all__ = [
    "all_not_null", "duplicate_key_count", "explode_values", "label_rank", "latest_per_key",
    "median_per_key", "order_by_labels", "top_per_key", "union_all", "DEFAULT_LG_K", "distinct_sketch", "merge_sketches",
    "sketch_estimate",
]
