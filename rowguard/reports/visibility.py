"""Reports on row visibility by user and patient.

Reports that cover all users avoid filtering a table once per user. Instead, they aggregate it by
patient and subtract the totals of each user's hidden patients from the grand total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import as_column, is_filled
from rowguard.functions.values import as_amount, money_total
from rowguard.operators.access import (
    RowFilter,
    get_exclusions,
    links,
    sum_row_counts,
    find_invalid_flag_links,
)
from rowguard.operators.edits import find_visibility_changes
from rowguard.operators.groups import EVERYONE, get_direct_users
from rowguard.operators.joins import lookup_join, fan_out_join
from rowguard.operators.rows import (
    count_by_key,
    row_count,
    combine_single_rows,
    union_all,
)
from rowguard.operators.sketches import set_fingerprint
from rowguard.session import get_shuffle_partitions


def count_claims_per_patient(claims: DataFrame) -> DataFrame:
    """Count claims per `patient_id` as `claim_rows`."""
    return count_by_key(claims, "patient_id", "claim_rows")


def summarise_table_visibility(
    df: DataFrame, row_filter: RowFilter, subject_column: str
) -> DataFrame:
    """Return one row counting total, visible and hidden rows and hidden patients under a filter."""
    subjects = df.select(as_column(subject_column).alias("patient_id"))
    hidden_counts = row_filter.hidden_tally(subjects, "patient_id").agg(
        sum_row_counts().alias("hidden_rows"),
        F.count_distinct("patient_id").alias("hidden_patients"),
    )
    visible_rows = (F.col("total_rows") - F.col("hidden_rows")).alias("visible_rows")
    counts = combine_single_rows(row_count(df, "total_rows"), hidden_counts)
    return counts.select("total_rows", visible_rows, *hidden_counts.columns)


def summarise_visibility_per_user(
    crosswalk: DataFrame,
    group_members: DataFrame,
    demographics: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """Count hidden patients, visible demographics rows and visible claims for each known user."""
    chart_counts = count_by_key(demographics, "patient_id", "chart_rows")
    counts_per_patient = chart_counts.join(
        count_claims_per_patient(claims), "patient_id", "full"
    )
    entries = union_all(
        [
            lookup_join(get_exclusions(crosswalk), counts_per_patient, "patient_id"),
            crosswalk.select("staff_email"),
            get_direct_users(group_members).select(
                F.col("user_email").alias("staff_email")
            ),
        ]
    )
    hidden_counts = (
        entries.filter(is_filled("staff_email") & (F.col("staff_email") != EVERYONE))
        .groupBy(F.col("staff_email").alias("user_email"))
        .agg(
            F.count("patient_id").alias("hidden_patients"),
            F.zeroifnull(F.sum("chart_rows")).alias("chart_rows"),
            F.zeroifnull(F.sum("claim_rows")).alias("claim_rows"),
        )
    )
    return hidden_counts.select(
        "user_email",
        "hidden_patients",
        (row_count(demographics).scalar() - F.col("chart_rows")).alias(
            "visible_demographics"
        ),
        (row_count(claims).scalar() - F.col("claim_rows")).alias("visible_claims"),
    )


def evaluate_strict_reads(crosswalk: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each user's strict read outcome (served or refused) and visible claim count."""
    entries = union_all(
        [
            crosswalk.select("staff_email"),
            find_invalid_flag_links(crosswalk).select("staff_email", "is_excluded"),
            lookup_join(
                get_exclusions(crosswalk),
                count_claims_per_patient(claims),
                "patient_id",
                "inner",
            ),
        ]
    )
    user_counts = (
        entries.filter(is_filled("staff_email"))
        .groupBy("staff_email")
        .agg(
            F.count("is_excluded").alias("unreadable_flags"),
            F.zeroifnull(F.sum("claim_rows")).alias("hidden_claims"),
        )
    )
    is_served = F.col("unreadable_flags") == 0
    visible_claims = row_count(claims).scalar() - F.col("hidden_claims")
    return user_counts.select(
        "staff_email",
        "unreadable_flags",
        F.when(is_served, "served").otherwise("refused").alias("outcome"),
        F.when(is_served, visible_claims).alias("visible_claims"),
    )


def compute_visibility_classes(crosswalk: DataFrame) -> DataFrame:
    """Group users with identical exclusions into equivalence classes.

    Returns one row per user, including the smallest email in their class and the class size.
    """
    users = (
        union_all([get_exclusions(crosswalk), crosswalk.select("staff_email")])
        .filter(is_filled("staff_email"))
        .groupBy("staff_email")
        .agg(
            F.count("patient_id").alias("hidden_patients"),
            set_fingerprint("patient_id").alias("fingerprint"),
        )
    )
    class_keys = ["hidden_patients", "fingerprint"]
    classes = users.groupBy(*class_keys).agg(
        F.min("staff_email").alias("class_email"), F.count("*").alias("class_size")
    )
    return lookup_join(users, classes, class_keys).drop("fingerprint")


def summarise_patient_restrictions(
    demographics: DataFrame, crosswalk: DataFrame, claims: DataFrame
) -> DataFrame:
    """Count linked and excluded users per patient, and flag when all linked users are excluded."""
    user_counts = (
        links(crosswalk.filter(is_filled("staff_email")))
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("linked_users"),
            F.count_if("is_hidden").alias("excluded_users"),
        )
    )
    patients = (
        demographics.filter(is_filled("patient_id")).select("patient_id").distinct()
    )
    linked = F.col("linked_users")
    excluded = F.col("excluded_users")
    all_excluded = ((linked > 0) & (linked == excluded)).alias("all_excluded")
    return (
        patients.join(user_counts, "patient_id", "left")
        .join(count_claims_per_patient(claims), "patient_id", "left")
        .fillna(0)
        .select("patient_id", linked, excluded, all_excluded, "claim_rows")
    )


def compute_edit_impact(
    crosswalk: DataFrame, changes: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return the user-patient pairs that `changes` would hide or reveal, with claim counts."""
    visibility_changes = find_visibility_changes(crosswalk, changes)
    return lookup_join(
        visibility_changes, count_claims_per_patient(claims), "patient_id"
    ).select(
        "staff_email",
        "patient_id",
        F.when(F.col("is_hidden"), "hidden").otherwise("revealed").alias("effect"),
        F.zeroifnull("claim_rows").alias("claim_rows"),
    )


def compute_payer_totals_per_user(claims: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the count and paid total of visible claims for each user and payer.

    Each user's hidden claims are subtracted from the payer grand totals. Users are hashed into
    shards and the totals are replicated to every shard, so the work is evenly distributed and
    bounded by the output size.
    """
    measures = (
        F.sum("claim_rows").alias("claim_rows"),
        money_total("paid").alias("paid"),
    )
    amounts = claims.withColumns(
        {"claim_rows": F.lit(1), "paid": as_amount("paid_amount")}
    )
    per_patient = amounts.groupBy("patient_id", "payer").agg(*measures)
    per_payer = amounts.groupBy("payer").agg(*measures)

    user_links = crosswalk.filter(is_filled("staff_email"))
    num_shards = get_shuffle_partitions(claims.sparkSession)
    sharded = per_payer.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    user_shard = F.pmod(F.hash("staff_email"), F.lit(num_shards))
    users = user_links.select("staff_email").distinct().withColumn("shard", user_shard)
    grand_totals = fan_out_join(users, sharded, ["shard"])

    hidden = lookup_join(get_exclusions(user_links), per_patient, "patient_id", "inner")
    deductions = hidden.withColumns(
        {"claim_rows": -F.col("claim_rows"), "paid": -F.col("paid")}
    )
    totals = (
        union_all([grand_totals, deductions])
        .groupBy("staff_email", "payer")
        .agg(*measures)
    )
    return totals.filter(F.col("claim_rows") > 0).withColumnRenamed(
        "paid", "paid_total"
    )
