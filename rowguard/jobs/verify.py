"""Jobs that verify row filtering by reading the base tables and protected copies as one user."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.jobs.seed import SEEDED_TABLES, seed_from_csv
from rowguard.jobs.settings import PROTECTED_COPIES, JobSettings
from rowguard.operators.access import sum_row_counts
from rowguard.operators.rows import prepend_literal_columns, union_all
from rowguard.sources.folders import write_folders

# This patient is excluded for the placeholder staff ID and should be filtered out of the copies.
PROBE_PATIENT = "P0007"


class VerificationResult(NamedTuple):
    """Per-table visible row counts (`counts`) and the probe patient's visible rows (`lookups`)."""

    counts: DataFrame
    lookups: dict[str, DataFrame]

    def sections(self) -> dict[str, DataFrame]:
        """Return all results, keyed by the section name used to write and print them."""
        lookups = {f"lookup_{name}": df for name, df in self.lookups.items()}
        return {"verified_counts": self.counts, **lookups}


def verify_schema(
    spark: SparkSession, settings: JobSettings, patient_id: str = PROBE_PATIENT
) -> VerificationResult:
    """Count visible rows in both base tables and their copies, and look up one patient in each."""
    user = settings.user(spark)
    names = [*(base.name for base in PROTECTED_COPIES.values()), *PROTECTED_COPIES]
    tables = settings.open_schema(spark).open_tables(names, user)
    is_probe_patient = F.col("patient_id") == patient_id
    aggregations = (
        sum_row_counts().alias("row_count"),
        sum_row_counts(is_probe_patient).alias("lookup_rows"),
    )
    counts = union_all(
        prepend_literal_columns(
            table.tally("patient_id").agg(*aggregations),
            table_name=name,
            principal=user,
        )
        for name, table in tables.items()
    )
    return VerificationResult(
        counts,
        {name: table.visible(is_probe_patient) for name, table in tables.items()},
    )


def seed_and_verify(
    spark: SparkSession,
    settings: JobSettings,
    csv_dir: str,
    report_dir: str,
    *,
    patient_id: str = PROBE_PATIENT,
) -> dict[str, DataFrame]:
    """Seed the schema and, if that succeeds, verify it with the same settings.

    The five seeded row counts, four verified counts and four lookups are written to `report_dir`
    and returned by name. Both jobs read as the same user, so a table that appears in both reports
    is only counted once.
    """
    seed_result = seed_from_csv(spark, settings, csv_dir)
    verification = verify_schema(spark, settings, patient_id)
    report = write_folders(report_dir, **verification.sections())
    verified_counts = report["verified_counts"].select("table_name", "row_count")
    remaining_counts = seed_result.row_counts(
        [name for name in SEEDED_TABLES if name not in verification.lookups]
    )
    return (
        write_folders(
            report_dir, loaded_counts=union_all([verified_counts, remaining_counts])
        )
        | report
    )
