"""Storing, copying, protecting and verifying tables in a catalog schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.concurrency import run_concurrently
from rowguard.jobs.crosswalk import update_stored_crosswalk, store_crosswalk
from rowguard.jobs.seed import seed_from_tables, seed_in_place
from rowguard.jobs.verify import verify_schema
from rowguard.operators.access import sum_row_counts
from rowguard.operators.rows import prepend_literal_columns, union_all
from rowguard.operators.tags import SUBJECT_COLUMN_TAG
from rowguard.plans.defaults import (
    DEFAULT_LOADER,
    DEFAULT_READER,
    build_isolated_schema_settings,
)
from rowguard.plans.fragments import BOUND_CROSSWALK, EDITED_CROSSWALK, hidden
from rowguard.schemas import (
    CLAIMS,
    CROSSWALK,
    CROSSWALK_CHANGES,
    DEMOGRAPHICS,
    SOURCE_TABLES,
)
from rowguard.sources.dataset import Dataset
from rowguard.sources.folders import write_folders
from rowguard.sources.scratch import materialize


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the demographics files in place and read the table by its fully qualified name."""
    warehouse = build_isolated_schema_settings(spark, None).open_warehouse(spark)
    warehouse.attach(
        DEMOGRAPHICS.name, Dataset(spark, data_dir).path(DEMOGRAPHICS.name)
    )
    return warehouse.read(DEMOGRAPHICS.name)


TABLE_SCAN_SQL = "SELECT * FROM patient_demographics"


def table_overwrite(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write demographics to a table, overwrite its data and schema with claims, and read it."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_isolated_schema_settings(spark, output_dir).open_warehouse(spark)
    for table in (DEMOGRAPHICS, CLAIMS):
        warehouse.overwrite("patient_records", dataset[table])
    return warehouse.read("patient_records")


TABLE_OVERWRITE_SQL = "SELECT * FROM patient_claims"


def table_copy(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the claims, overwrite the base table with paid claims, and count both by status."""
    claims = Dataset(spark, data_dir)[CLAIMS]
    warehouse = build_isolated_schema_settings(spark, output_dir).open_warehouse(spark)
    base_table = CLAIMS.name
    snapshot_table = f"{CLAIMS.name}_snapshot"
    warehouse.overwrite(base_table, claims)
    warehouse.copy(base_table, snapshot_table)
    warehouse.overwrite(base_table, claims.filter(F.col("claim_status") == "paid"))
    combined = union_all(
        prepend_literal_columns(warehouse.read(name), table=name)
        for name in (base_table, snapshot_table)
    )
    return combined.groupBy("claim_status").agg(
        F.count_if(F.col("table") == base_table).alias("base_rows"),
        F.count_if(F.col("table") == snapshot_table).alias("copy_rows"),
    )


TABLE_COPY_SQL = """
    SELECT claim_status, count(*) FILTER (claim_status = 'paid') AS base_rows, count(*) AS copy_rows
    FROM patient_claims GROUP BY claim_status
"""


def seed_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_LOADER,
    output_dir: str | None = None,
) -> DataFrame:
    """Seed and protect a schema from Parquet, then count rows in its five tables as the loader."""
    dataset = Dataset(spark, data_dir)
    tables = {table.name: dataset[table] for table in SOURCE_TABLES}
    return seed_from_tables(
        spark, build_isolated_schema_settings(spark, output_dir, user), tables
    ).row_counts()


_LOADER_VIEW_QUERIES = {
    f"{table}{suffix}": f"(SELECT * FROM {table} t {condition})"
    for table in (DEMOGRAPHICS.name, CLAIMS.name)
    for suffix, condition in (
        ("", ""),
        (
            "_with_abac",
            "WHERE NOT "
            + hidden("t.patient_id", f"'{DEFAULT_LOADER}'", BOUND_CROSSWALK),
        ),
    )
}

SEED_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {relation}"
    for name, relation in {
        **_LOADER_VIEW_QUERIES,
        CROSSWALK.name: CROSSWALK.name,
    }.items()
)


def verify_protected_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_LOADER,
    output_dir: str | None = None,
) -> DataFrame:
    """Show that a user sees all rows of the base tables but fewer rows of the protected tables.

    Returns the counts and writes them to ``verification`` with the results of the four lookups.
    """
    settings = build_isolated_schema_settings(spark, output_dir, user)
    seed_in_place(spark, settings, Dataset(spark, data_dir))
    sections = verify_schema(spark, settings).sections()
    return write_folders(f"{settings.location}/verification", **sections)[
        "verified_counts"
    ]


VERIFY_PROTECTED_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{DEFAULT_LOADER}' AS principal, count(*) AS row_count,
           count(*) FILTER (patient_id = 'P0007') AS lookup_rows
    FROM {relation}
    """ for name, relation in _LOADER_VIEW_QUERIES.items())


def live_crosswalk_read(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_READER,
    output_dir: str | None = None,
) -> DataFrame:
    """Count a user's visible claims and patients before and after updating the stored crosswalk."""
    dataset = Dataset(spark, data_dir)
    schema = build_isolated_schema_settings(spark, output_dir).open_schema(spark)
    schema.set_tags([(CLAIMS.name, CLAIMS.subject_column, SUBJECT_COLUMN_TAG)])
    run_concurrently(
        spark,
        partial(schema.source.attach, CLAIMS.name, dataset.path(CLAIMS.name)),
        partial(store_crosswalk, schema.source, dataset[CROSSWALK]),
    )
    schema.protect([CLAIMS.name])

    def count_visible(phase: str) -> DataFrame:
        claims = schema.open_tables([CLAIMS.name], user)[CLAIMS.name]
        return claims.tally("patient_id").agg(
            F.lit(phase).alias("phase"),
            sum_row_counts().alias("visible_rows"),
            F.count_distinct("patient_id").alias("visible_patients"),
        )

    counts_before = materialize(count_visible("before"))
    update_stored_crosswalk(schema.source, dataset[CROSSWALK_CHANGES])
    return counts_before.union(count_visible("after"))


LIVE_CROSSWALK_READ_SQL = " UNION ALL ".join(
    f"""
    SELECT '{phase}' AS phase, count(*) AS visible_rows,
           count(DISTINCT patient_id) AS visible_patients
    FROM patient_claims c WHERE NOT {hidden('c.patient_id', crosswalk=crosswalk)}
    """
    for phase, crosswalk in (("before", CROSSWALK.name), ("after", EDITED_CROSSWALK))
)
