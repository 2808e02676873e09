"""Upserts of incoming claim corrections into the stored claims.

A claim's current version is its latest record by `sent_at`, then `file_id`, then `record_no`. It
replaces every stored row with the same `claim_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import is_blank, is_filled
from rowguard.operators.joins import hot_key_join, add_match_flag, one_to_one_join
from rowguard.operators.rows import get_latest_per_key
from rowguard.schemas import CLAIMS

RECORD_ORDER = ("sent_at", "file_id", "record_no")


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest record for each non-blank `claim_id`."""
    return get_latest_per_key(
        records.filter(is_filled("claim_id")), ["claim_id"], RECORD_ORDER
    )


def get_records_without_id(records: DataFrame) -> DataFrame:
    """Return the records that cannot be merged because their `claim_id` is blank."""
    return records.filter(is_blank("claim_id"))


def merge_versions(stored_claims: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert `versions` into the stored claims, setting `origin` to updated, inserted or kept."""
    incoming_ids = versions.select("claim_id")
    flagged_claims = add_match_flag(
        stored_claims, incoming_ids, "claim_id", "is_replaced", hot_key_join
    )
    unchanged_claims = flagged_claims.filter(~F.col("is_replaced"))
    replaced_ids = flagged_claims.filter("is_replaced").select("claim_id").distinct()
    upserts = add_match_flag(
        versions, replaced_ids, "claim_id", "is_known", one_to_one_join
    )
    origin = F.when(F.col("is_known"), "updated").otherwise("inserted")
    return unchanged_claims.select(
        *CLAIMS.columns, F.lit("kept").alias("origin")
    ).unionByName(upserts.select(*CLAIMS.columns, origin.alias("origin")))


def find_drifted_claims(snapshot: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the claims in `versions` that are missing, duplicated or stale in the snapshot."""
    claim_struct = F.struct(*CLAIMS.columns)
    current_versions = versions.select("claim_id", claim_struct.alias("current"))
    snapshot_counts = (
        hot_key_join(snapshot, current_versions, "claim_id", "inner")
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("snapshot_rows"),
            F.count_if(~claim_struct.eqNullSafe(F.col("current"))).alias("stale_rows"),
        )
    )
    comparison_df = versions.select("claim_id", "file_id").join(
        snapshot_counts, "claim_id", "left"
    )
    return (
        comparison_df.fillna(0, ["snapshot_rows", "stale_rows"])
        .filter((F.col("snapshot_rows") != 1) | (F.col("stale_rows") > 0))
        .select("claim_id", "snapshot_rows", "stale_rows", "file_id")
    )
