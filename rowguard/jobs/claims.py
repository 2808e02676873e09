"""Jobs that ingest, validate and upsert claims."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.concurrency import run_concurrently
from rowguard.operators.corrections import (
    get_latest_versions,
    find_drifted_claims,
    merge_versions,
    get_records_without_id,
)
from rowguard.operators.joins import one_to_one_join
from rowguard.operators.quality import validate_claims, cast_to_declared_types
from rowguard.schemas import CLAIMS
from rowguard.sources.claim_files import parse_claim_records, files_without_records
from rowguard.sources.folders import write_folder, write_folders
from rowguard.sources.scratch import materialize
from rowguard.sources.warehouse import Warehouse


def ingest_claim_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write all parsed records as strings to ``records`` and list the ``files_without_records``."""
    records = write_folder(
        parse_claim_records(files).drop("sent_at"), f"{output_dir}/records"
    )
    write_folder(
        files_without_records(files, records), f"{output_dir}/files_without_records"
    )
    return records


def load_valid_claims(
    claims: DataFrame, demographics: DataFrame, output_dir: str
) -> DataFrame:
    """Write valid claims, deduplicated and typed, to ``claims`` and the rest to ``quarantine``.

    Quarantined rows keep their raw strings and gain `verdict` and `copies` columns. Returns those
    two columns plus `claim_id` and `patient_id` for every distinct row, read back from the output.
    """
    clean_df, flagged_df = validate_claims(claims, demographics)
    flagged_df = materialize(flagged_df)
    is_valid = F.col("verdict") == "loaded"
    deduplicated_df = flagged_df.filter(is_valid)
    valid_df = clean_df.unionByName(deduplicated_df.select(*claims.columns))
    outputs = write_folders(
        output_dir,
        claims=cast_to_declared_types(valid_df, CLAIMS.declared_types),
        quarantine=flagged_df.filter(~is_valid),
    )
    columns = ("claim_id", "patient_id", "copies", "verdict")
    loaded_df = one_to_one_join(
        outputs["claims"], deduplicated_df.select("claim_id", "copies"), "claim_id"
    )
    loaded_df = loaded_df.fillna({"copies": 1}).withColumn("verdict", F.lit("loaded"))
    return loaded_df.select(*columns).union(outputs["quarantine"].select(*columns))


def upsert_claim_files(
    claims: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Write the upserted claims to ``claims`` and records with no ID to ``records_without_id``."""
    records = parse_claim_records(files)
    latest_versions, _ = run_concurrently(
        claims.sparkSession,
        partial(materialize, get_latest_versions(records)),
        partial(
            write_folder,
            get_records_without_id(records),
            f"{output_dir}/records_without_id",
        ),
    )
    return write_folder(merge_versions(claims, latest_versions), f"{output_dir}/claims")


def refresh_snapshot(warehouse: Warehouse, table: str, files: DataFrame) -> DataFrame:
    """Upsert the latest claim versions into a snapshot table and return the drifted claims."""
    snapshot = warehouse.read(table)
    latest_versions = materialize(get_latest_versions(parse_claim_records(files)))
    drifted_claims = materialize(find_drifted_claims(snapshot, latest_versions))
    warehouse.overwrite(table, merge_versions(snapshot, latest_versions).drop("origin"))
    return drifted_claims
