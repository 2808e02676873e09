"""Skew-resistant running aggregates that avoid processing a key's full history in one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.functions.times import MICROSECOND, epoch_micros, floor_div
from rowguard.operators.joins import hot_key_join, lookup_join

_MICROSECONDS_PER_HOUR = timedelta(hours=1) // MICROSECOND

# Aggregate name -> (aggregate function, function that merges two partial results).
_AGGREGATES = {
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
}


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_name: str,
    value: Column,
    keys: Sequence[str],
    position: Column,
    block_length: int = _MICROSECONDS_PER_HOUR,
) -> DataFrame:
    """Add `output_col` with the running min, max or sum of `value` per key, ordered by `position`.

    `position` is an integer, usually microseconds, and ties are included. Rows are partitioned by
    key and block; the aggregate of earlier blocks is joined in from a table with one row per block.
    """
    agg_fn, merge_fn = _AGGREGATES[agg_name]
    block_keys = [*keys, "_block"]
    block_df = df.withColumns(
        {
            "_value": value,
            "_position": position,
            "_block": floor_div(position, block_length),
        }
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = block_df.groupBy(*block_keys).agg(agg_fn("_value").alias("_total"))
    prior_totals = block_totals.select(
        *block_keys, agg_fn("_total").over(prior_window).alias("_carried")
    )
    in_block_agg = agg_fn("_value").over(
        Window.partitionBy(*block_keys).orderBy("_position")
    )
    joined_df = block_df.join(
        prior_totals.filter(F.col("_carried").isNotNull()), block_keys, "left"
    )
    return joined_df.select(
        *df.columns, merge_fn(in_block_agg, F.col("_carried")).alias(output_col)
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    greatest: bool = False,
) -> DataFrame:
    """Left join each row to the latest version of its key at or before the row's `time_col`.

    Both inputs must have the `keys` and `time_col` columns. Timestamp ties resolve to the greatest
    version, comparing the remaining columns in order; with `greatest`, that version also takes
    precedence over later ones. Both sides are deduplicated by key and timestamp before sorting.
    """
    join_keys = [*keys, time_col]
    payload_cols = [name for name in versions.columns if name not in join_keys]
    matched_versions = hot_key_join(
        versions, df.select(*keys).distinct(), keys, "left_semi"
    )
    version_struct = (
        F.struct(*payload_cols) if greatest else F.struct(time_col, *payload_cols)
    )
    timeline = (
        matched_versions.select(*join_keys, version_struct.alias("_version"))
        .unionByName(df.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("_version").alias("_version"))
    )
    as_of_df = with_running_aggregate(
        timeline, "_found", "max", F.col("_version"), keys, epoch_micros(time_col)
    )
    return lookup_join(
        df,
        as_of_df.select(*join_keys, *(f"_found.{c}" for c in payload_cols)),
        join_keys,
    )


def with_trailing_count(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Add `output_col` with the row count per key over the trailing `lookback`, bounds inclusive.

    Each row contributes +1 at its timestamp and -1 when it leaves the window, so the count is a
    running sum whose cost does not depend on the number of rows in a window.
    """
    event_time = F.col("_micros")
    expiry_time = F.col("_micros") + (lookback // MICROSECOND + 1)
    events = df.withColumn("_micros", epoch_micros(time_col))
    deltas = F.array(
        F.struct(event_time.alias("_micros"), F.lit(1).alias("_step")),
        F.struct(expiry_time.alias("_micros"), F.lit(-1).alias("_step")),
    )
    join_keys = [*keys, "_micros"]
    net_deltas = (
        events.select(*keys, F.inline(deltas))
        .groupBy(*join_keys)
        .agg(F.sum("_step").alias("_step"))
    )
    counts = with_running_aggregate(
        net_deltas, output_col, "sum", F.col("_step"), keys, event_time
    ).drop("_step")
    return lookup_join(events, counts, join_keys).drop("_micros")
