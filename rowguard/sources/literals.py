"""Build small DataFrames from literal values such as settings and names."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Create a small DataFrame from mappings, filling missing columns with null.

    Unlike ``createDataFrame``, this starts no Python workers, and the planner knows it is small.
    """
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def no_rows(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], ddl).limit(0)
