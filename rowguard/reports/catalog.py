"""Catalog-wide audits for exposed tables and stale tags and policies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import as_column, is_filled
from rowguard.operators.access import get_exclusions
from rowguard.operators.graphs import find_nearest_origins
from rowguard.operators.groups import EVERYONE, nested_users
from rowguard.operators.joins import lookup_join, add_match_flag
from rowguard.operators.policies import MATCHER_KEY, expand_policy_targets
from rowguard.operators.rows import (
    count_by_key,
    prepend_literal_columns,
    row_count,
    union_all,
)
from rowguard.operators.tags import (
    PROTECTED_TABLE_TAG,
    SUBJECT_COLUMN_TAG,
    TAG_KEY_COLUMNS,
    Tag,
    explode_catalog_columns,
    get_existing_column_tags,
    has_valid_key,
    expand_tag_matchers,
    normalise_tags,
    find_tagged_tables,
)
from rowguard.sources.literals import create_literal_df


def compute_policy_coverage(
    catalog: DataFrame,
    tags: DataFrame,
    policies: DataFrame,
    table_tag: Tag = PROTECTED_TABLE_TAG,
) -> DataFrame:
    """Return each table's policy count, broken policy count and coverage `status`.

    A policy is broken unless it matches exactly one column. Policies are pre-aggregated by target
    and tag, so individual schema-level policies never fan out to every table in the schema.
    """
    policy_keys = ["target_name", "tag_key", "tag_value"]
    targets = expand_policy_targets(catalog)
    applicable_counts = lookup_join(
        targets, count_by_key(policies, "target_name", "reaching"), "target_name"
    )
    tag_matchers = expand_tag_matchers(get_existing_column_tags(tags, catalog))
    unambiguous_matchers = count_by_key(tag_matchers, MATCHER_KEY, "matches").filter(
        "matches = 1"
    )
    target_matchers = lookup_join(unambiguous_matchers, targets, "table_name", "inner")
    counts_by_matcher = count_by_key(normalise_tags(policies), policy_keys, "sound")
    valid_counts = lookup_join(target_matchers, counts_by_matcher, policy_keys, "inner")
    policy_count = F.zeroifnull(F.sum("reaching"))
    counts = (
        union_all(
            [
                applicable_counts,
                valid_counts,
                prepend_literal_columns(
                    find_tagged_tables(tags, table_tag), tagged=True
                ),
            ]
        )
        .groupBy("table_name")
        .agg(
            (F.count("tagged") > 0).alias("is_tagged"),
            policy_count.alias("policy_count"),
            (policy_count - F.zeroifnull(F.sum("sound"))).alias("broken_count"),
            (F.count("target_name") > 0).alias("is_in_catalog"),
        )
    )
    status = (
        F.when(F.col("broken_count") > 0, "broken")
        .when(F.col("policy_count") > 0, "protected")
        .when(F.col("is_tagged"), "exposed")
        .otherwise("open")
    )
    return (
        counts.filter("is_in_catalog")
        .drop("is_in_catalog")
        .withColumn("status", status)
    )


def find_coverage_changes(
    catalog: DataFrame, tags: DataFrame, policies: DataFrame, new_policies: DataFrame
) -> DataFrame:
    """Find tables whose coverage status would change, with `status_before` and `status_after`."""
    before, after = (
        compute_policy_coverage(catalog, tags, policy_df).select(
            "table_name", F.col("status").alias(status_column)
        )
        for status_column, policy_df in (
            ("status_before", policies),
            ("status_after", new_policies),
        )
    )
    return before.join(after, "table_name").filter("status_before <> status_after")


def compute_grantee_reach(
    policies: DataFrame, group_members: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Count how many users with exclusions are covered by each grantee's policies.

    A policy applies only to direct members of its grantee, so it does not enforce the exclusions
    of `unfiltered_users`. `nested_users` counts those who only appear to be covered because they
    belong to the grantee through a nested group.
    """
    excluded_users = (
        get_exclusions(crosswalk)
        .filter(is_filled("staff_email"))
        .select("staff_email")
        .distinct()
    )
    grantee_users = nested_users(
        group_members, policies.select(F.col("grantee").alias("group_name"))
    )
    members = add_match_flag(
        grantee_users, excluded_users, {"staff_email": "user_email"}, "is_barred"
    )
    is_direct = F.col("depth") == 1
    grantee_stats = members.groupBy(F.col("group_name").alias("grantee")).agg(
        F.min(F.when(F.col("user_email") == EVERYONE, F.col("depth"))).alias(
            "depth_of_everyone"
        ),
        F.count_if(F.col("is_barred") & is_direct).alias("direct"),
        F.count_if("is_barred").alias("held"),
    )
    total_count = row_count(excluded_users).scalar()
    wildcard_depth = F.col("depth_of_everyone")
    filtered_count = F.when(wildcard_depth == 1, total_count).otherwise(
        F.zeroifnull("direct")
    )
    member_count = F.when(wildcard_depth.isNotNull(), total_count).otherwise(
        F.zeroifnull("held")
    )
    policy_counts = count_by_key(policies, "grantee", "policy_count")
    return policy_counts.join(grantee_stats, "grantee", "left").select(
        *policy_counts.columns,
        filtered_count.alias("filtered_users"),
        (total_count - filtered_count).alias("unfiltered_users"),
        (member_count - filtered_count).alias("nested_users"),
    )


def _find_stale_tags(assignments: DataFrame, catalog: DataFrame) -> DataFrame:
    column_keys = ["table_name", "column_name"]
    flagged = add_match_flag(
        assignments, catalog.select("table_name"), "table_name", "has_table"
    )
    flagged = add_match_flag(
        flagged, explode_catalog_columns(catalog), column_keys, "has_column"
    )
    is_column_missing = F.col("column_name").isNotNull() & ~F.col("has_column")
    return flagged.select(
        F.col("assignment_id").alias("entry_id"),
        F.col("table_name").alias("target_name"),
        F.when(~F.col("has_table"), "no_target")
        .when(is_column_missing, "no_column")
        .alias("reason"),
    )


def _find_stale_policies(
    policies: DataFrame, catalog: DataFrame, group_members: DataFrame
) -> DataFrame:
    targets = expand_policy_targets(catalog).select("target_name").distinct()
    groups = group_members.select("group_name").distinct()
    flagged = add_match_flag(policies, targets, "target_name", "has_target")
    flagged = add_match_flag(flagged, groups, {"group_name": "grantee"}, "has_grantee")
    reason = F.when(~F.col("has_target"), "no_target").when(
        ~F.col("has_grantee"), "no_grantee"
    )
    entry_id = F.col("policy_id").alias("entry_id")
    return flagged.select(entry_id, "target_name", reason.alias("reason"))


def find_stale_entries(
    assignments: DataFrame,
    policies: DataFrame,
    catalog: DataFrame,
    group_members: DataFrame,
) -> DataFrame:
    """Find tag assignments and policies that reference a dropped table, column or group."""
    tag_entries = prepend_literal_columns(
        _find_stale_tags(assignments, catalog), kind="tag"
    )
    policy_entries = prepend_literal_columns(
        _find_stale_policies(policies, catalog, group_members), kind="policy"
    )
    return tag_entries.unionByName(policy_entries).filter(F.col("reason").isNotNull())


def find_governed_tag_violations(
    assignments: DataFrame,
    policies: DataFrame,
    statements: DataFrame,
    governed_tags: Mapping[str, Iterable[str]],
) -> DataFrame:
    """Find tag assignments, policies and create statements that violate `governed_tags`.

    A tag may use any key, but a governed key requires an allowed value. A policy requires a
    governed key with either an allowed value or none. Keys and values are returned unnormalised.
    """
    allowed_tags = [
        Tag(key, value) for key, values in governed_tags.items() for value in values
    ]
    create_statements = statements.filter(F.col("change_kind") == "create")
    entries = union_all(
        df.select(F.lit(kind), id_column, target_column, "tag_key", "tag_value").toDF(
            "kind", "entry_id", "target_name", "tag_key", "tag_value"
        )
        for kind, df, id_column, target_column in (
            ("tag", assignments, "assignment_id", "table_name"),
            ("policy", policies, "policy_id", "target_name"),
            ("statement", create_statements, "statement_id", "target_name"),
        )
    )
    is_tag = F.col("kind") == "tag"
    is_governed = (
        F.col("tag_key").isin([Tag(key).key for key in governed_tags]).eqNullSafe(True)
    )
    matches_allowed_tag = reduce(
        or_, (tag.matches() for tag in allowed_tags if tag.value), F.lit(False)
    )
    is_allowed = F.when(F.col("tag_value") == "", ~is_tag).otherwise(
        matches_allowed_tag
    )
    reason = F.when(~is_governed, F.when(~is_tag, "ungoverned_key")).when(
        ~is_allowed, "value_not_allowed"
    )
    normalised = normalise_tags(entries.withColumn("written", F.struct("*")))
    return normalised.select("written.*", reason.alias("reason")).dropna(
        subset="reason"
    )


def find_ignored_corrections(
    assignments: DataFrame,
    table_tag: Tag = PROTECTED_TABLE_TAG,
    column_tag: Tag = SUBJECT_COLUMN_TAG,
) -> DataFrame:
    """Find tags whose latest assignment, `assignment_id`, differs from the value in effect.

    Later values are silently ignored, so their authors may assume they were applied.
    `blocks_protection` is true if the ignored value would have marked a table as protected or
    identified its subject column.
    """
    is_table_tag = F.col("column_name").isNull()
    is_protection_tag = F.when(is_table_tag, table_tag.matches()).otherwise(
        column_tag.matches()
    )
    blocks_protection = F.max_by(is_protection_tag, "assignment_id") & ~F.min_by(
        is_protection_tag, "assignment_id"
    )
    assignments_by_key = normalise_tags(assignments.filter(has_valid_key())).groupBy(
        *TAG_KEY_COLUMNS
    )
    return assignments_by_key.agg(
        F.min_by("tag_value", "assignment_id").alias("kept_value"),
        F.max_by("tag_value", "assignment_id").alias("requested_value"),
        F.max("assignment_id").alias("assignment_id"),
        blocks_protection.alias("blocks_protection"),
    ).filter(F.col("kept_value") != F.col("requested_value"))


def find_untagged_descendants(
    catalog: DataFrame, tags: DataFrame, table_tag: Tag = PROTECTED_TABLE_TAG
) -> DataFrame:
    """Find untagged tables downstream of tagged ones, with the nearest `origin_table` and `hops`.

    A copy inherits neither tags nor policies, so these tables may expose unfiltered patient rows.
    """
    tagged_tables = find_tagged_tables(tags, table_tag).join(
        catalog, "table_name", "left_semi"
    )
    lineage_edges = catalog.select(
        F.explode("source_tables").alias("source"), F.col("table_name").alias("target")
    )
    reachable_tables = find_nearest_origins(lineage_edges, tagged_tables.toDF("node"))
    return reachable_tables.filter(F.col("hops") > 0).toDF(
        "table_name", "hops", "origin_table"
    )


def _text_signature(column: str) -> Column:
    """Hash byte length and first character into 1,024 buckets; equal strings share a bucket."""
    return F.pmod(F.hash(F.octet_length(column), F.ascii(column)), F.lit(1024))


def find_subject_column_candidates(
    tables: Mapping[str, DataFrame], demographics: DataFrame
) -> DataFrame:
    """Count the patient ids in each string column, and flag columns where most values are ids.

    A value whose signature matches no patient id cannot be one, so most values, including free
    text, are counted without being shuffled. The remaining values are compared exactly.
    """
    string_columns = [
        (table, name)
        for table, df in tables.items()
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    column_metadata = [
        {"column_no": index, "table_name": table, "column_name": name}
        for index, (table, name) in enumerate(string_columns)
    ]

    def unpivot_string_columns(table: str) -> DataFrame:
        value_structs = (
            F.struct(F.lit(index).alias("column_no"), as_column(name).alias("value"))
            for index, (source_table, name) in enumerate(string_columns)
            if source_table == table
        )
        return (
            tables[table]
            .select(F.inline(F.array(*value_structs)))
            .filter(is_filled("value"))
        )

    id_signatures = demographics.agg(
        F.collect_set(_text_signature("patient_id"))
    ).scalar()
    candidate_id = F.when(
        F.array_contains(id_signatures, _text_signature("value")), F.col("value")
    )
    unpivoted = union_all(map(unpivot_string_columns, dict(string_columns))).withColumn(
        "value", candidate_id
    )
    value_counts = count_by_key(unpivoted, ["column_no", "value"], "n")
    patient_ids = demographics.select("patient_id").distinct()
    counts = (
        add_match_flag(value_counts, patient_ids, {"patient_id": "value"}, "is_id")
        .groupBy("column_no")
        .agg(
            F.sum("n").alias("filled_rows"),
            F.sum(F.when(F.col("is_id"), F.col("n"))).alias("matching_rows"),
        )
    )
    ddl = "column_no int, table_name string, column_name string"
    return (
        create_literal_df(demographics.sparkSession, column_metadata, ddl)
        .join(counts, "column_no", "left")
        .drop("column_no")
        .fillna(0)
        .withColumn("is_candidate", 2 * F.col("matching_rows") > F.col("filled_rows"))
    )
