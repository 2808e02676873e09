"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import as_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def row_count(df: DataFrame, count_col: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias(count_col))


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, without a join."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def count_by_key(df: DataFrame, keys: str | Sequence[str], count_col: str) -> DataFrame:
    """Count the rows per key, including null keys."""
    key_cols = map(as_column, [keys] if isinstance(keys, str) else keys)
    return df.groupBy(*key_cols).agg(F.count("*").alias(count_col))


def filter_by_patient_ids(
    df: DataFrame, patient_ids: Sequence[str], subject_column: str = "patient_id"
) -> DataFrame:
    """Filter to the given patients by exact id. The predicate is pushed down to the file scan."""
    return df.filter(as_column(subject_column).isin(*patient_ids))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the `order_by` columns; nulls sort first.

    Uses an aggregation instead of a window, so each task shuffles at most one row per hot key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)
