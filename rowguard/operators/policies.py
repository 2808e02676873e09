"""Row-filter policies, stored as table rows.

A policy is identified by its target (a table, or a schema for all of its tables) and its name.
It filters reads by members of its grantee group, using the single column that has its tag.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.operators.groups import list_groups, get_user_groups
from rowguard.operators.joins import lookup_join
from rowguard.operators.rows import (
    prepend_literal_columns,
    get_latest_per_key,
    union_all,
)
from rowguard.operators.tags import (
    SUBJECT_COLUMN_TAG,
    Tag,
    get_existing_column_tags,
    has_valid_key,
    expand_tag_matchers,
    normalise_tags,
    single_column_or_null,
)

POLICY_KEY = ("target_name", "policy_name")
MATCHER_KEY = ("table_name", "tag_key", "tag_value")


@dataclass(frozen=True)
class Policy:
    """A policy to apply to tables, granted to the first candidate group that exists."""

    column_tag: Tag = SUBJECT_COLUMN_TAG
    name: str = "patient_row_filter"
    grantee_candidates: tuple[str, ...] = ("All account users", "account users")
    remark: str = "Hides the patients that the crosswalk excludes for the reader"


class StatementResults(NamedTuple):
    policies: DataFrame
    refused: DataFrame


def resolve_grantees(statements: DataFrame, group_members: DataFrame) -> DataFrame:
    """Add `grantee`, the first of `grantee_candidates` that exists, with its 1-based `candidate_no`
    and `covers_everyone` flag. All three are null if no candidate exists."""
    candidates = statements.select(
        "statement_id", F.posexplode("grantee_candidates").alias("position", "grantee")
    )
    groups = list_groups(group_members)
    existing = lookup_join(candidates, groups, {"group_name": "grantee"}, "inner")
    grantees = existing.groupBy("statement_id").agg(
        F.min_by("grantee", "position").alias("grantee"),
        (F.min("position") + 1).alias("candidate_no"),
        F.min_by("covers_everyone", "position").alias("covers_everyone"),
    )
    return statements.join(grantees, "statement_id", "left")


def apply_statements(
    policies: DataFrame, statements: DataFrame, group_members: DataFrame
) -> StatementResults:
    """Apply create-or-replace and drop statements in `statement_id` order.

    A statement's validity does not depend on earlier ones, so only the latest valid statement per
    policy matters. Refused statements have no effect and are returned with a `reason`.
    """
    is_drop = F.col("change_kind") == "drop"
    reason = (
        F.when(is_drop, None)
        .when(F.col("change_kind") != "create", "unknown_kind")
        .when(~has_valid_key(), "invalid_tag_key")
        .when(F.col("grantee").isNull(), "no_grantee")
    )
    validated = resolve_grantees(statements, group_members).withColumn("reason", reason)
    accepted = normalise_tags(validated.filter(F.col("reason").isNull())).select(
        *POLICY_KEY, "change_kind", "grantee", "tag_key", "tag_value", "statement_id"
    )
    latest = get_latest_per_key(accepted, POLICY_KEY, ["statement_id"])
    upserts = _with_policy_ids(latest.filter(~is_drop).drop("change_kind"), policies)
    return StatementResults(
        policies=union_all([drop_policies(policies, latest), upserts]),
        refused=validated.filter(F.col("reason").isNotNull()).select(
            *statements.columns, "reason"
        ),
    )


def drop_policies(policies: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Remove policies by `target_name` and `policy_name`, ignoring any that do not exist."""
    return lookup_join(
        policies, to_drop.select(*POLICY_KEY).distinct(), POLICY_KEY, "left_anti"
    )


def _with_policy_ids(upserts: DataFrame, policies: DataFrame) -> DataFrame:
    """Add `policy_id`. A replaced policy keeps its id; a new one gets a negative hash of its target
    and name, which is stable across reruns and cannot collide with auto-increment ids.
    """
    existing_ids = policies.groupBy(*POLICY_KEY).agg(
        F.min("policy_id").alias("policy_id")
    )
    policy_id = F.coalesce("policy_id", F.xxhash64(*POLICY_KEY).bitwiseOR(-(2**63)))
    return lookup_join(upserts, existing_ids, POLICY_KEY).withColumn(
        "policy_id", policy_id
    )


def plan_rollout(
    catalog: DataFrame,
    tags: DataFrame,
    policies: DataFrame,
    group_members: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Determine for each table in `catalog` whether `policy` is created, replaced or refused.

    It is refused unless exactly one column has its tag and one of its candidate grantees exists.
    """
    tagged_columns = get_existing_column_tags(
        tags.filter(policy.column_tag.matches()), catalog
    )
    candidates = F.lit(list(policy.grantee_candidates)).cast("array<string>")
    grantee = group_members.filter(
        F.col("group_name").isin(*policy.grantee_candidates)
    ).agg(F.min_by("group_name", F.array_position(candidates, F.col("group_name"))))
    existing = policies.filter(F.col("policy_name") == policy.name)
    entries = [
        prepend_literal_columns(catalog.select("table_name"), is_listed=True),
        tagged_columns.select("table_name", "column_name"),
        prepend_literal_columns(
            existing.select(F.col("target_name").alias("table_name")), has_policy=True
        ),
    ]
    tables = (
        union_all(entries)
        .groupBy("table_name")
        .agg(
            F.count("column_name").alias("matching_columns"),
            single_column_or_null().alias("subject_column"),
            F.bool_or("has_policy").alias("has_policy"),
            F.bool_or("is_listed").alias("is_listed"),
        )
        .filter("is_listed")
    )
    outcome = (
        F.when(F.col("subject_column").isNull() | F.col("grantee").isNull(), "refused")
        .when(F.col("has_policy"), "replaced")
        .otherwise("created")
    )
    return tables.withColumn("grantee", grantee.scalar()).select(
        "table_name",
        "matching_columns",
        "subject_column",
        "grantee",
        outcome.alias("outcome"),
    )


def apply_rollout(policies: DataFrame, rollout: DataFrame, policy: Policy) -> DataFrame:
    """Return `policies` with the planned rollout upserted; refused tables keep their policies."""
    accepted = rollout.filter(F.col("outcome") != "refused").select(
        F.col("table_name").alias("target_name"),
        F.lit(policy.name).alias("policy_name"),
        "grantee",
        F.lit(policy.column_tag.key).alias("tag_key"),
        F.lit(policy.column_tag.value).alias("tag_value"),
        F.lit(policy.remark).alias("remark"),
    )
    return union_all(
        [drop_policies(policies, accepted), _with_policy_ids(accepted, policies)]
    )


def expand_policy_targets(catalog: DataFrame) -> DataFrame:
    """Pair each `table_name` with each applicable `target_name`: the table and its schema."""
    targets = F.array_distinct(F.array("table_name", "schema_name"))
    return catalog.select("table_name", F.explode(targets).alias("target_name"))


def filter_policies_for_user(
    policies: DataFrame, group_members: DataFrame, user: str
) -> DataFrame:
    """Return the policies whose grantee group has `user` or ``*`` as a direct member."""
    groups = get_user_groups(group_members, user)
    return lookup_join(policies, groups, {"group_name": "grantee"}, "left_semi")


def resolve_subject_columns(
    table_policies: DataFrame, column_tags: DataFrame
) -> DataFrame:
    """Resolve each tag required by the policies on a `table_name` to its `subject_column`.

    It is null unless exactly one column has the tag. `grantees` lists those policies' groups.
    """
    required_tags = prepend_literal_columns(
        normalise_tags(table_policies).select(*MATCHER_KEY, "grantee"), is_asked=True
    )
    return (
        union_all([required_tags, expand_tag_matchers(column_tags)])
        .groupBy(*MATCHER_KEY)
        .agg(
            F.bool_or("is_asked").alias("is_asked"),
            single_column_or_null().alias("subject_column"),
            F.collect_set("grantee").alias("grantees"),
        )
        .filter("is_asked")
        .select("table_name", "subject_column", "grantees")
    )
