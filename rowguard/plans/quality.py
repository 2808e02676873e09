"""Data quality checks and type casting for the three source tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from rowguard.operators import quality
from rowguard.operators.rows import prepend_literal_columns, union_all
from rowguard.plans.defaults import resolve_output_folder
from rowguard.plans.fragments import (
    parse_amount_sql,
    day,
    non_blank_sql,
    parse_flag_sql,
)
from rowguard.schemas import CLAIMS, CROSSWALK, DEMOGRAPHICS, SOURCE_TABLES, Table
from rowguard.sources.dataset import Dataset
from rowguard.sources.folders import write_folders


def _run_check_per_table(
    tables: Iterable[Table], check: Callable[[Table], DataFrame]
) -> DataFrame:
    return union_all(
        prepend_literal_columns(check(table), table_name=table.name) for table in tables
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate primary keys in the demographics and claims tables."""
    dataset = Dataset(spark, data_dir)
    keyed_tables = (DEMOGRAPHICS, CLAIMS)
    return _run_check_per_table(
        keyed_tables,
        lambda table: quality.find_key_violations(dataset[table], table.primary_key),
    )


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows
    FROM {table} t GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL
    """
    for table, key in (
        ("patient_demographics", "patient_id"),
        ("patient_claims", "claim_id"),
    )
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in each required column."""
    dataset = Dataset(spark, data_dir)
    return _run_check_per_table(
        SOURCE_TABLES,
        lambda table: quality.count_missing_values(dataset[table], table.required),
    )


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) - count({column}) AS null_rows,
           count({column}) FILTER (NOT {non_blank_sql(column)}) AS blank_rows, count(*) AS total_rows
    FROM {table}
    """
    for table, columns in (
        (
            "patient_demographics",
            ("patient_id", "first_name", "last_name", "date_of_birth"),
        ),
        ("patient_claims", ("claim_id", "patient_id", "service_date")),
        (
            "staff_patient_crosswalk",
            ("staff_id", "patient_id", "is_excluded", "staff_email"),
        ),
    )
    for column in columns
)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient IDs in claims or the crosswalk with no matching demographics record."""
    dataset = Dataset(spark, data_dir)
    demographics_df = dataset[DEMOGRAPHICS]
    return _run_check_per_table(
        (CLAIMS, CROSSWALK),
        lambda table: quality.find_orphan_keys(
            dataset[table], "patient_id", demographics_df, DEMOGRAPHICS.primary_key
        ),
    )


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, patient_id, count(*) AS row_count
    FROM {table} ANTI JOIN patient_demographics USING (patient_id)
    WHERE patient_id IS NOT NULL GROUP BY patient_id
    """ for table in ("patient_claims", "staff_patient_crosswalk"))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crosswalk rows whose exclusion flag is neither 0 nor 1; these hide no patients."""
    return quality.find_invalid_flags(Dataset(spark, data_dir)[CROSSWALK])


CHECK_DOMAIN_SQL = f"""
    SELECT * FROM staff_patient_crosswalk
    WHERE is_excluded IS NOT NULL AND coalesce({parse_flag_sql()} NOT IN (0, 1), true)
"""


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, valid and invalid values in each date, amount and flag column."""
    dataset = Dataset(spark, data_dir)
    return _run_check_per_table(
        SOURCE_TABLES,
        lambda table: quality.profile_type_conformance(
            dataset[table], table.declared_types
        ),
    )


CHECK_COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) FILTER (NOT {non_blank_sql(column)}) AS blank_rows, count({cast_sql}) AS valid_rows,
           count(*) FILTER ({non_blank_sql(column)} AND {cast_sql} IS NULL) AS invalid_rows
    FROM {table}
    """
    for table, column, cast_sql in (
        ("patient_demographics", "date_of_birth", day("date_of_birth")),
        ("patient_claims", "service_date", day("service_date")),
        ("patient_claims", "billed_amount", parse_amount_sql("billed_amount")),
        ("patient_claims", "paid_amount", parse_amount_sql("paid_amount")),
        (
            "staff_patient_crosswalk",
            "is_excluded",
            parse_flag_sql("is_excluded", "SMALLINT"),
        ),
    )
)


def typed_projection(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cast the source tables to their declared types, write them, and return the typed claims."""
    dataset = Dataset(spark, data_dir)
    typed_tables = {
        t.name: quality.cast_to_declared_types(dataset[t], t.declared_types)
        for t in SOURCE_TABLES
    }
    return write_folders(resolve_output_folder(spark, output_dir), **typed_tables)[
        CLAIMS.name
    ]


TYPED_PROJECTION_SQL = f"""
    SELECT * REPLACE (
        {day('service_date')} AS service_date,
        {parse_amount_sql('billed_amount')} AS billed_amount,
        {parse_amount_sql('paid_amount')} AS paid_amount)
    FROM patient_claims
"""
