"""Helpers for joining decisions computed on narrow tables back to their source documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.operators.joins import hot_key_join
from rowguard.session import get_shuffle_partitions
from rowguard.sources.scratch import materialize


def row_key() -> Column:
    """Return a non-null key that distinguishes documents even if ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `decisions` (one per `row_key`) to `docs`, nesting each document in a `row` struct.

    The struct prevents name collisions between document columns and any other columns.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    return hot_key_join(keyed_docs, decisions, "row_key", how)


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return all ungrouped documents, plus exactly one document marked `kept` per group.

    `members` has one row (`row_key`, `group`, `kept`) for each row of `docs` that belongs to a
    group. Ties among kept rows, such as duplicates, are broken by content.
    """
    members = materialize(members.groupBy("row_key", "group", "kept").count())
    winners = (
        members.filter("kept").groupBy("group").agg(F.min("row_key").alias("row_key"))
    )
    decisions = members.join(
        winners.select("row_key", F.lit(True).alias("wins")), "row_key", "left"
    )
    decisions = materialize(
        decisions.filter(F.col("wins").isNull() | (F.col("count") > 1)).select(
            "row_key", "wins"
        )
    )
    retained = join_decisions(docs, decisions.select("row_key"), "left_anti").select(
        "row"
    )
    if not (duplicate_keys := decisions.filter("wins")).isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduped = (
            join_decisions(docs, duplicate_keys, "inner")
            .groupBy("row_key")
            .agg(min_hash_row)
        )
        retained = retained.union(deduped.select("row"))
    return retained.select("row.*")


def with_offsets(
    df: DataFrame, group_col: str, size: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add `offset`, the cumulative `size` of the preceding rows with the same `group_col`.

    Rows are ordered by `shuffle_key`, a 64-bit hash, and then by `tiebreakers`. Each group is split
    into pre-aggregated hash ranges, so even the largest group is distributed across all tasks. The
    result does not depend on the number of ranges.
    """
    range_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    df = df.withColumn("key_range", F.shiftright("shuffle_key", 64 - range_bits))
    totals = df.groupBy(group_col, "key_range").agg(F.sum(size).alias("total"))
    running_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("key_range")
    )
    starts = totals.select(
        group_col, "key_range", (running_total - F.col("total")).alias("range_start")
    )
    range_window = Window.partitionBy(group_col, "key_range").orderBy(
        "shuffle_key", *tiebreakers
    )
    running_size = F.sum(size).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(starts, [group_col, "key_range"])
        .withColumn("offset", F.col("range_start") + running_size - size)
        .drop("key_range", "range_start")
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact floor division of non-negative integers."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact ceiling division of non-negative integers."""
    return floor_div(dividend + divisor - 1, divisor)
