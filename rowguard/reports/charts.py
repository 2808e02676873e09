"""Duplicate chart reports. An exclusion covers one id and leaves a person's other ids visible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import is_filled
from rowguard.operators.access import PAIR_COLUMNS, get_exclusions
from rowguard.operators.graphs import cluster_by_shared_value
from rowguard.operators.joins import lookup_join, fan_out_join
from rowguard.reports.visibility import count_claims_per_patient

# Two charts belong to the same person if all columns of any one match key are non-blank and equal.
IDENTIFYING_COLUMNS = (
    ("insurance_member_id",),
    ("first_name", "last_name", "date_of_birth"),
)


def resolve_patient_identities(demographics: DataFrame) -> DataFrame:
    """Map each `patient_id` to a `person_id` (the person's smallest id) and `chart_count`."""
    match_keys = [
        F.when(is_filled(*columns), F.array(*columns))
        for columns in IDENTIFYING_COLUMNS
    ]
    memberships = demographics.filter(is_filled("patient_id")).select(
        F.col("patient_id").alias("member"),
        F.explode(F.array(*match_keys)).alias("value"),
    )
    return cluster_by_shared_value(memberships).toDF(
        "patient_id", "person_id", "chart_count"
    )


def find_exclusion_gaps(
    demographics: DataFrame, crosswalk: DataFrame, claims: DataFrame
) -> DataFrame:
    """Find charts a user can read although another chart of the same person is hidden from them.

    Exclusions are aggregated to one row per user and person before joining to that person's
    charts. The join key is salted to limit skew from people with very many charts.
    """
    num_salt_buckets = F.floor(F.sqrt("chart_count"))
    duplicate_charts = resolve_patient_identities(demographics).filter(
        F.col("chart_count") > 1
    )
    exclusions = get_exclusions(crosswalk.filter(is_filled("staff_email")))
    person_exclusions = (
        lookup_join(exclusions, duplicate_charts, "patient_id", "inner")
        .groupBy("staff_email", "person_id", "chart_count")
        .agg(F.min("patient_id").alias("hidden_patient_id"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), num_salt_buckets - 1)))
    )
    salted_charts = duplicate_charts.select(
        "patient_id",
        "person_id",
        F.pmod(F.xxhash64("patient_id"), num_salt_buckets).alias("shard"),
    )
    related_charts = fan_out_join(
        person_exclusions, salted_charts, ["person_id", "shard"]
    )
    gaps = lookup_join(related_charts, exclusions, PAIR_COLUMNS, "left_anti")
    return lookup_join(gaps, count_claims_per_patient(claims), "patient_id").select(
        *PAIR_COLUMNS,
        "hidden_patient_id",
        F.zeroifnull("claim_rows").alias("exposed_claims"),
    )
