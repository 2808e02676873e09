"""Data quality checks that return violations of declared types and constraints.

Parquet enforces no key or domain constraints, and one bad row should not fail an entire load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import is_blank, is_filled
from rowguard.functions.values import as_amount, as_date, as_flag, try_parse_as
from rowguard.operators.joins import hot_key_join, lookup_join, add_match_flag
from rowguard.operators.rows import count_by_key
from rowguard.sources.scratch import materialize


def cast_to_declared_types(
    df: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Cast string columns to their declared types; malformed values become null."""
    return df.withColumns(
        {name: try_parse_as(name, dtype) for name, dtype in declared_types.items()}
    )


def _split_suspect_rows(
    df: DataFrame, key: str, suspect_keys: DataFrame, is_invalid: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows and deduplicated suspect rows with a `copies` count.

    A row is suspect if its key is in `suspect_keys` or `is_invalid` is true. Suspects are detected
    from a narrow projection, so only those few rows are compared on all columns.
    """
    keys = materialize(suspect_keys.select(key))
    flagged = add_match_flag(df, keys, key, "_is_doubtful", hot_key_join)
    is_suspect = F.col("_is_doubtful") | is_invalid
    valid = flagged.filter(~is_suspect).select(*df.columns)
    return valid, count_by_key(flagged.filter(is_suspect), df.columns, "copies")


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate `key_value` with its `row_count` and `distinct_rows`."""
    duplicate_keys = count_by_key(df, key, "n").filter(F.col("n") > 1)
    _, violations = _split_suspect_rows(df, key, duplicate_keys, F.col(key).isNull())
    return violations.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def find_orphan_keys(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null `foreign_key` values missing from `parents`, with their `row_count`."""
    child_keys = count_by_key(
        children.filter(F.col(foreign_key).isNotNull()), foreign_key, "row_count"
    )
    parent_keys = count_by_key(parents, parent_key, "n").toDF(
        foreign_key, "parent_rows"
    )
    # Avoid an anti join, which the optimizer may push below the aggregation.
    return (
        child_keys.join(parent_keys, foreign_key, "left")
        .filter("parent_rows IS NULL")
        .drop("parent_rows")
    )


def find_invalid_flags(crosswalk: DataFrame) -> DataFrame:
    """Return the crosswalk rows whose `is_excluded` is non-null but does not parse as 0 or 1."""
    is_in_domain = F.coalesce(as_flag("is_excluded").isin(0, 1), F.lit(False))
    return crosswalk.filter(F.col("is_excluded").isNotNull() & ~is_in_domain)


def _aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return one row of metrics per `column_name`, all computed in a single scan."""
    profiles = (
        F.struct(F.lit(name).alias("column_name"), *aggs)
        for name, aggs in metrics.items()
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def count_missing_values(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Count `null_rows`, non-null `blank_rows` and `total_rows` for each required column."""
    metrics = {
        name: [
            F.count_if(F.col(name).isNull()).alias("null_rows"),
            F.count_if(F.trim(name) == "").alias("blank_rows"),
            F.count("*").alias("total_rows"),
        ]
        for name in required_cols
    }
    return _aggregate_per_column(df, metrics)


def profile_type_conformance(
    df: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Count `blank_rows`, `valid_rows` and `invalid_rows` for each column with a declared type."""
    metrics = {}
    for name, dtype in declared_types.items():
        blank_count = F.count_if(is_blank(name))
        valid_count = F.count(try_parse_as(name, dtype))
        metrics[name] = [
            blank_count.alias("blank_rows"),
            valid_count.alias("valid_rows"),
            (F.count("*") - blank_count - valid_count).alias("invalid_rows"),
        ]
    return _aggregate_per_column(df, metrics)


class ClaimValidationResult(NamedTuple):
    """Valid, unique claims (`sound`) and the deduplicated remainder (`others`).

    Each row of `others` has a `copies` count and a `verdict`: the first constraint it violates,
    or ``loaded`` if it is valid but has exact duplicates.
    """

    sound: DataFrame
    others: DataFrame


def _first_row_violation() -> Column:
    """Return the first row-level constraint that a claim violates, or null."""

    def is_invalid_amount(name: str) -> Column:
        return is_filled(name) & as_amount(name).isNull()

    return (
        F.when(~is_filled("claim_id", "patient_id"), "missing_id")
        .when(as_date("service_date").isNull(), "bad_date")
        .when(
            is_invalid_amount("billed_amount") | is_invalid_amount("paid_amount"),
            "bad_amount",
        )
    )


def validate_claims(
    claims: DataFrame, demographics: DataFrame
) -> ClaimValidationResult:
    """Validate each claim's required columns, types, patient reference and key uniqueness."""
    unknown_patients = find_orphan_keys(
        claims, "patient_id", demographics, "patient_id"
    )
    unknown_patients = materialize(unknown_patients.select("patient_id"))
    claim_keys = claims.select("claim_id", "patient_id")
    suspect_keys = (
        add_match_flag(
            claim_keys, unknown_patients, "patient_id", "is_unknown", hot_key_join
        )
        .groupBy("claim_id")
        .agg(((F.count("*") > 1) | F.bool_or("is_unknown")).alias("is_doubtful"))
        .filter("is_doubtful")
    )
    valid, suspects = _split_suspect_rows(
        claims, "claim_id", suspect_keys, _first_row_violation().isNotNull()
    )
    suspects = materialize(suspects)
    annotated = lookup_join(
        suspects, count_by_key(suspects, "claim_id", "variants"), "claim_id"
    )
    annotated = add_match_flag(annotated, unknown_patients, "patient_id", "is_unknown")
    verdict = (
        _first_row_violation()
        .when(F.col("is_unknown"), "unknown_patient")
        .when(F.col("variants") > 1, "repeated_key")
        .otherwise("loaded")
    )
    return ClaimValidationResult(
        valid, annotated.select(*suspects.columns, verdict.alias("verdict"))
    )
