"""Plans for validating, loading and merging claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowguard.jobs import claims as jobs
from rowguard.plans.defaults import (
    resolve_output_folder,
    build_isolated_schema_settings,
)
from rowguard.plans.fragments import (
    CLAIM_COLUMNS,
    CLAIM_RECORDS,
    CLAIM_VERSIONS,
    CSV_LINES,
    parse_amount_sql,
    day,
    non_blank_sql,
)
from rowguard.schemas import CLAIM_FILES, CLAIMS, DEMOGRAPHICS
from rowguard.sources.claim_files import inspect_files
from rowguard.sources.dataset import Dataset


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each claim file's total and ragged record counts, status and first identical file."""
    return inspect_files(Dataset(spark, data_dir)[CLAIM_FILES])


CSV_FILE_CHECK_SQL = f"""
    SELECT file_id, greatest(len(lines) - 1, 0) AS records,
           len([line FOR line IN lines IF len(line) <> len(lines[1])]) AS ragged_records,
           CASE WHEN len(lines) <= 1 THEN 'no_rows'
                WHEN NOT list_has_all(lines[1], {CLAIMS.columns}) THEN 'missing_columns'
                ELSE 'ok' END AS status,
           min(file_id) OVER (PARTITION BY csv_text) AS first_file_id
    FROM {CSV_LINES}
"""


def csv_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the records of all claim files into a single table, keeping fields as strings."""
    claim_files = Dataset(spark, data_dir)[CLAIM_FILES]
    return jobs.ingest_claim_files(
        claim_files, resolve_output_folder(spark, output_dir)
    )


CSV_INGEST_SQL = f"SELECT file_id, record_no, {CLAIM_COLUMNS} FROM {CLAIM_RECORDS}"


def validated_claims_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load valid claims, quarantine the rest, and return each claim's validation result."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    validation_results = jobs.load_valid_claims(
        dataset[CLAIMS], dataset[DEMOGRAPHICS], output_path
    )
    return validation_results.select("claim_id", "patient_id", "copies", "verdict")


VALIDATED_CLAIMS_LOAD_SQL = f"""
    SELECT claim_id, patient_id, copies, CASE
        WHEN NOT {non_blank_sql('claim_id', 'patient_id')} THEN 'missing_id'
        WHEN {day('service_date')} IS NULL THEN 'bad_date'
        WHEN {non_blank_sql('billed_amount')} AND {parse_amount_sql('billed_amount')} IS NULL THEN 'bad_amount'
        WHEN {non_blank_sql('paid_amount')} AND {parse_amount_sql('paid_amount')} IS NULL THEN 'bad_amount'
        WHEN NOT EXISTS (SELECT 1 FROM patient_demographics d WHERE d.patient_id = c.patient_id)
            THEN 'unknown_patient'
        WHEN count(*) OVER (PARTITION BY claim_id) > 1 THEN 'repeated_key'
        ELSE 'loaded' END AS verdict
    FROM (SELECT *, count(*) AS copies FROM patient_claims GROUP BY ALL) c
"""


def merge_claim_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the claim files into the claims table, keeping the latest record for each claim."""
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return jobs.upsert_claim_files(dataset[CLAIMS], dataset[CLAIM_FILES], output_path)


MERGE_CLAIM_FILES_SQL = f"""
    WITH versions AS {CLAIM_VERSIONS}
    SELECT {CLAIM_COLUMNS}, 'kept' AS origin FROM patient_claims ANTI JOIN versions USING (claim_id)
    UNION ALL
    SELECT {CLAIM_COLUMNS},
           if(claim_id IN (SELECT claim_id FROM patient_claims), 'updated', 'inserted')
    FROM versions
"""


def protected_copy_drift(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report claims where the snapshot has drifted from the claim files, then refresh it."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_isolated_schema_settings(spark, output_dir).open_warehouse(spark)
    snapshot_table = f"{CLAIMS.name}_with_abac"
    if not warehouse.has_table(snapshot_table):
        warehouse.attach(snapshot_table, dataset.path(CLAIMS.name))
    return jobs.refresh_snapshot(warehouse, snapshot_table, dataset[CLAIM_FILES])


_CLAIM_DIFF_CONDITION = " OR ".join(
    f"c.{name} IS DISTINCT FROM v.{name}" for name in CLAIMS.columns
)

PROTECTED_COPY_DRIFT_SQL = f"""
    SELECT v.claim_id, count(c.claim_id) AS snapshot_rows,
           count(c.claim_id) FILTER ({_CLAIM_DIFF_CONDITION}) AS stale_rows, v.file_id
    FROM {CLAIM_VERSIONS} v LEFT JOIN patient_claims c ON c.claim_id = v.claim_id
    GROUP BY v.claim_id, v.file_id
    HAVING snapshot_rows <> 1 OR stale_rows > 0
"""
