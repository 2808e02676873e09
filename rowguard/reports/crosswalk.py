"""Crosswalk data quality reports: conflicting links, unmatched exclusions and similar caseloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import normalize_text, is_blank, is_filled
from rowguard.functions.values import as_flag, excludes
from rowguard.operators.access import PAIR_COLUMNS, get_caseloads, get_exclusions
from rowguard.operators.graphs import cluster_by_shared_value
from rowguard.operators.groups import get_direct_users
from rowguard.operators.joins import lookup_join, add_match_flag, one_to_one_join
from rowguard.operators.rows import count_by_key
from rowguard.operators.similarity import find_similar_sets


def find_duplicate_links(crosswalk: DataFrame) -> DataFrame:
    """Find user-patient pairs with multiple rows, and flag those whose rows conflict."""
    pair_counts = (
        crosswalk.filter(is_filled(*PAIR_COLUMNS))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count("*").alias("link_rows"),
            F.count_if(excludes()).alias("excluding_rows"),
            F.count_if(as_flag("is_excluded") == 0).alias("allowing_rows"),
        )
    )
    is_conflict = (F.col("excluding_rows") > 0) & (F.col("allowing_rows") > 0)
    return pair_counts.filter(F.col("link_rows") > 1).withColumn(
        "is_conflict", is_conflict
    )


def _with_match_status(
    df: DataFrame, column: str, reference: DataFrame, status_column: str
) -> DataFrame:
    """Classify `column` against the single-column `reference` as blank, ok, near or unknown."""
    reference = reference.toDF("value")
    normalised_values = reference.select(
        normalize_text("value").alias("value")
    ).distinct()
    flagged = add_match_flag(df, reference.distinct(), {"value": column}, "is_exact")
    flagged = add_match_flag(
        flagged, normalised_values, {"value": normalize_text(column)}, "is_near"
    )
    status = (
        F.when(is_blank(column), "blank")
        .when(F.col("is_exact"), "ok")
        .when(F.col("is_near"), "near")
        .otherwise("unknown")
    )
    return flagged.select(*df.columns, status.alias(status_column))


def find_unmatched_exclusions(
    crosswalk: DataFrame, group_members: DataFrame, demographics: DataFrame
) -> DataFrame:
    """The exclusions whose user or patient does not exist as written.

    A status of ``near`` means that it would, apart from case and padding.
    """
    pair_counts = count_by_key(crosswalk.filter(excludes()), PAIR_COLUMNS, "row_count")
    users = get_direct_users(group_members).select("user_email")
    patients = demographics.select("patient_id")
    classified = _with_match_status(pair_counts, "staff_email", users, "email_status")
    classified = _with_match_status(
        classified, "patient_id", patients, "patient_status"
    )
    unmatched = classified.filter(
        (F.col("email_status") != "ok") | (F.col("patient_status") != "ok")
    )
    return unmatched.select(
        *PAIR_COLUMNS, "email_status", "patient_status", "row_count"
    )


def _canonicalise_column(df: DataFrame, column: str, reference: DataFrame) -> DataFrame:
    """Replace `column` with its canonical `reference` value, or null if unmatched or ambiguous.

    Exact matches are kept. Other values need a unique match, ignoring case and padding.
    """
    reference = reference.toDF("value").filter(is_filled("value"))
    unique_spelling = F.when(F.min("value") == F.max("value"), F.min("value")).alias(
        "spelling"
    )
    spelling_lookup = reference.groupBy(normalize_text("value").alias("loosely")).agg(
        unique_spelling
    )
    flagged = add_match_flag(df, reference.distinct(), {"value": column}, "is_exact")
    flagged = lookup_join(flagged, spelling_lookup, {"loosely": normalize_text(column)})
    canonical_value = F.when(F.col("is_exact"), F.col(column)).otherwise(
        F.col("spelling")
    )
    return flagged.withColumn(column, canonical_value).select(*df.columns)


def suggest_exclusion_repairs(
    crosswalk: DataFrame, group_members: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Suggest exclusions to add to correct mistyped ones, with their `mistyped_rows` counts.

    Ambiguous values that match multiple users or patients are skipped.
    """
    raw_pairs = count_by_key(crosswalk.filter(excludes()), PAIR_COLUMNS, "n")
    canonical_pairs = _canonicalise_column(
        raw_pairs, "staff_email", get_direct_users(group_members).select("user_email")
    )
    canonical_pairs = _canonicalise_column(
        canonical_pairs, "patient_id", demographics.select("patient_id")
    ).dropna()
    pair_counts = canonical_pairs.groupBy(*PAIR_COLUMNS).agg(
        F.sum("n").alias("mistyped_rows")
    )
    flagged = add_match_flag(
        pair_counts,
        get_exclusions(crosswalk),
        PAIR_COLUMNS,
        "is_hidden",
        one_to_one_join,
    )
    return flagged.filter(~F.col("is_hidden")).drop("is_hidden")


def find_similar_caseloads(crosswalk: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Find all pairs of users whose caseloads have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(get_caseloads(crosswalk).toDF("owner", "item"), threshold)
    return pairs.toDF("email_a", "email_b", "shared_patients", "similarity")


def resolve_staff_identities(crosswalk: DataFrame) -> DataFrame:
    """Cluster emails by shared staff id, and count the cluster's exclusions each email is missing.

    Exclusions are keyed by email, so an employee whose address changes loses the earlier ones.
    """
    staff_ids = crosswalk.filter(is_filled("staff_email")).select(
        F.col("staff_email").alias("member"),
        F.when(is_filled("staff_id"), F.col("staff_id")).alias("value"),
    )
    users = cluster_by_shared_value(staff_ids).toDF(
        "staff_email", "cluster_email", "cluster_size"
    )
    users_with_aliases = users.filter(F.col("cluster_size") > 1)
    exclusions = lookup_join(
        get_exclusions(crosswalk), users_with_aliases, "staff_email", "inner"
    )
    counts_by_email = count_by_key(exclusions, "staff_email", "own")
    counts_by_cluster = exclusions.groupBy("cluster_email").agg(
        F.count_distinct("patient_id").alias("pooled")
    )
    joined = lookup_join(
        users.join(counts_by_email, "staff_email", "left"),
        counts_by_cluster,
        "cluster_email",
    )
    missing_count = F.zeroifnull("pooled") - F.zeroifnull("own")
    return joined.select(*users.columns, missing_count.alias("missing_exclusions"))
