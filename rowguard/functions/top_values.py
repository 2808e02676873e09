"""Approximate top-k values of a column, using sketches that support multi-stage merging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_values_sketch(value: Column, max_items_tracked: int) -> Column:
    """Aggregate values into a sketch that tracks counts for up to `max_items_tracked` of them."""
    return F.call_function("approx_top_k_accumulate", value, F.lit(max_items_tracked))


def merge_top_values(sketch_column: str, k: int, max_items_tracked: int) -> Column:
    """Aggregate sketches into up to `k` (value, estimated count) pairs.

    Always use a grouping key, even a constant: without one, Spark fails on an empty partition.
    """
    merged = F.call_function(
        "approx_top_k_combine", F.col(sketch_column), F.lit(max_items_tracked)
    )
    return F.call_function("approx_top_k_estimate", merged, F.lit(k))
