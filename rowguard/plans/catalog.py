"""Audits of the catalog, its tags, its policies and its groups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rowguard.operators.access import require_user
from rowguard.operators.groups import nested_users
from rowguard.operators.policies import apply_statements, filter_policies_for_user
from rowguard.operators.tags import resolve_effective_tags
from rowguard.plans.defaults import DEFAULT_READER
from rowguard.plans.fragments import (
    EFFECTIVE_TAGS,
    EXCLUSIONS,
    TAGGED_TABLES,
    non_blank_sql,
    strip_whitespace_sql,
    tag_value,
    is_valid_key_sql,
)
from rowguard.plans.policies import APPLY_POLICY_SQL
from rowguard.reports import catalog as reports
from rowguard.schemas import (
    ACCESS_REQUESTS,
    CATALOG_TABLES,
    CLAIMS,
    CROSSWALK,
    DEMOGRAPHICS,
    ENCOUNTERS,
    GROUP_MEMBERS,
    POLICY_CHANGES,
    ROW_POLICIES,
    TAG_ASSIGNMENTS,
)
from rowguard.sources.dataset import Dataset
from rowguard.sources.scratch import materialize

# Default governed tag keys and their allowed values, used unless an account defines its own.
GOVERNED_TAGS = {"abac": ("true",), "abac_pii_types": ("ssn", "address")}


def policy_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each table's policy coverage as protected, exposed, open or broken."""
    dataset = Dataset(spark, data_dir)
    tags = resolve_effective_tags(dataset[TAG_ASSIGNMENTS])
    return reports.compute_policy_coverage(
        dataset[CATALOG_TABLES], tags, dataset[ROW_POLICIES]
    )


def _coverage_sql(policies: str) -> str:
    return f"""
    WITH matches AS (
        SELECT c.table_name, count(t.column_name) AS n
        FROM catalog_tables c
        JOIN {policies} p ON p.target_name IN (c.table_name, c.schema_name)
        LEFT JOIN {EFFECTIVE_TAGS} t
          ON t.table_name = c.table_name AND list_contains(c.column_names, t.column_name)
         AND t.tag_key = {strip_whitespace_sql('p.tag_key')} AND {tag_value('p.tag_value')} IN ('', t.tag_value)
        GROUP BY c.table_name, p.policy_id
    ), counts AS (
        SELECT table_name, table_name IN {TAGGED_TABLES} AS is_tagged, count(n) AS policy_count,
               count(*) FILTER (n <> 1) AS broken_count
        FROM catalog_tables LEFT JOIN matches USING (table_name) GROUP BY table_name
    )
    SELECT *, CASE WHEN broken_count > 0 THEN 'broken' WHEN policy_count > 0 THEN 'protected'
                   WHEN is_tagged THEN 'exposed' ELSE 'open' END AS status
    FROM counts
"""


POLICY_COVERAGE_AUDIT_SQL = _coverage_sql("row_policies")


def user_policy_coverage(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Return each table's coverage, considering only the policies that apply to `user`.

    The status explains the user's query results: a protected table is filtered, a broken one
    returns no rows, and an exposed one is tagged but returns all rows.
    """
    dataset = Dataset(spark, data_dir)
    tags = resolve_effective_tags(dataset[TAG_ASSIGNMENTS])
    policies = filter_policies_for_user(
        dataset[ROW_POLICIES], dataset[GROUP_MEMBERS], require_user(user)
    )
    return reports.compute_policy_coverage(dataset[CATALOG_TABLES], tags, policies)


USER_POLICY_COVERAGE_SQL = _coverage_sql(f"""(
        SELECT * FROM row_policies WHERE grantee IN (
            SELECT group_name FROM group_members
            WHERE member_kind = 'user' AND member_name IN ('{DEFAULT_READER}', '*'))
    )""")


def ignored_tag_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag updates that were ignored because the first assigned value wins."""
    return reports.find_ignored_corrections(Dataset(spark, data_dir)[TAG_ASSIGNMENTS])


IGNORED_TAG_CORRECTIONS_SQL = f"""
    SELECT *, if(column_name IS NULL, tag_key = 'abac' AND requested_value = 'true',
                 tag_key = 'abac_pii_types' AND requested_value = 'ssn') AS blocks_protection
    FROM (
        SELECT table_name, column_name, {strip_whitespace_sql('a.tag_key')} AS tag_key,
               arg_min({tag_value('a.tag_value')}, a.assignment_id) AS kept_value,
               arg_max({tag_value('a.tag_value')}, a.assignment_id) AS requested_value,
               max(a.assignment_id) AS assignment_id
        FROM tag_assignments a WHERE {is_valid_key_sql('a.tag_key')} GROUP BY 1, 2, 3
    ) WHERE kept_value <> requested_value
"""


def policy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which tables the pending policy statements would expose, break or protect."""
    dataset = Dataset(spark, data_dir)
    policies = dataset[ROW_POLICIES]
    tags = resolve_effective_tags(dataset[TAG_ASSIGNMENTS])
    updated_policies = apply_statements(
        policies, dataset[POLICY_CHANGES], dataset[GROUP_MEMBERS]
    ).policies
    return reports.find_coverage_changes(
        dataset[CATALOG_TABLES], tags, policies, materialize(updated_policies)
    )


POLICY_CHANGE_IMPACT_SQL = f"""
    WITH changed AS (SELECT *, (target_name, policy_name) AS policy_id FROM ({APPLY_POLICY_SQL}))
    SELECT table_name, a.status AS status_before, b.status AS status_after
    FROM ({POLICY_COVERAGE_AUDIT_SQL}) a
    JOIN ({_coverage_sql('changed')}) b USING (table_name)
    WHERE a.status <> b.status
"""


def nested_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users in each group, whether direct members or members of nested groups."""
    return nested_users(Dataset(spark, data_dir)[GROUP_MEMBERS])


NESTED_GROUP_MEMBERS_SQL = """
    WITH RECURSIVE held(group_name, user_email, depth) USING KEY (group_name, user_email) AS (
        SELECT DISTINCT group_name, member_name, 1 FROM group_members WHERE member_kind = 'user'
        UNION ALL
        SELECT DISTINCT m.group_name, h.user_email, h.depth + 1
        FROM held h JOIN group_members m ON m.member_kind = 'group' AND m.member_name = h.group_name
        WHERE NOT EXISTS (
            SELECT 1 FROM recurring.held seen
            WHERE seen.group_name = m.group_name AND seen.user_email = h.user_email)
    )
    SELECT * FROM held
"""


def grantee_reach_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each grantee group, count the users whose exclusions its policies do not enforce."""
    dataset = Dataset(spark, data_dir)
    return reports.compute_grantee_reach(
        dataset[ROW_POLICIES], dataset[GROUP_MEMBERS], dataset[CROSSWALK]
    )


GRANTEE_REACH_AUDIT_SQL = f"""
    WITH members AS ({NESTED_GROUP_MEMBERS_SQL}),
    barred AS (SELECT DISTINCT staff_email FROM {EXCLUSIONS} WHERE {non_blank_sql('staff_email')}),
    reached AS (
        SELECT group_name AS grantee, min(depth) AS depth
        FROM members JOIN barred ON user_email IN (staff_email, '*')
        GROUP BY group_name, staff_email
    )
    SELECT grantee, policy_count, count(*) FILTER (depth = 1) AS filtered_users,
           (SELECT count(*) FROM barred) - count(*) FILTER (depth = 1) AS unfiltered_users,
           count(*) FILTER (depth > 1) AS nested_users
    FROM (SELECT grantee, count(*) AS policy_count FROM row_policies GROUP BY grantee)
    LEFT JOIN reached USING (grantee) GROUP BY grantee, policy_count
"""


def stale_tags_and_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags and policies that reference dropped tables, columns or groups."""
    dataset = Dataset(spark, data_dir)
    return reports.find_stale_entries(
        dataset[TAG_ASSIGNMENTS],
        dataset[ROW_POLICIES],
        dataset[CATALOG_TABLES],
        dataset[GROUP_MEMBERS],
    )


STALE_TAGS_AND_POLICIES_SQL = """
    SELECT * FROM (
        SELECT 'tag' AS kind, assignment_id AS entry_id, table_name AS target_name, CASE
            WHEN schema_name IS NULL THEN 'no_target'
            WHEN NOT list_contains(column_names, column_name) THEN 'no_column' END AS reason
        FROM tag_assignments LEFT JOIN catalog_tables USING (table_name)
        UNION ALL
        SELECT 'policy', policy_id, target_name, CASE
            WHEN target_name NOT IN (SELECT unnest([table_name, schema_name]) FROM catalog_tables)
                THEN 'no_target'
            WHEN grantee NOT IN (SELECT group_name FROM group_members) THEN 'no_grantee' END
        FROM row_policies
    ) WHERE reason IS NOT NULL
"""

_UNTAGGED_SOURCES = (CLAIMS, ENCOUNTERS, ACCESS_REQUESTS)


def discover_subject_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify string columns that contain patient IDs and need a tag, regardless of their name."""
    dataset = Dataset(spark, data_dir)
    tables = {table.name: dataset[table] for table in _UNTAGGED_SOURCES}
    return reports.find_subject_column_candidates(tables, dataset[DEMOGRAPHICS])


DISCOVER_SUBJECT_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS filled_rows,
           count(*) FILTER (t.{column} IN (SELECT patient_id FROM patient_demographics))
               AS matching_rows,
           2 * matching_rows > filled_rows AS is_candidate
    FROM {table.name} t WHERE {non_blank_sql(f't.{column}')}
    """
    for table in _UNTAGGED_SOURCES
    for column, data_type in table.stored_types.items()
    if data_type == "string"
)


def untagged_copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untagged tables derived directly or transitively from tagged tables."""
    dataset = Dataset(spark, data_dir)
    return reports.find_untagged_descendants(
        dataset[CATALOG_TABLES], resolve_effective_tags(dataset[TAG_ASSIGNMENTS])
    )


UNTAGGED_COPY_LINEAGE_SQL = f"""
    WITH RECURSIVE edges AS (
        SELECT unnest(source_tables) AS parent, table_name AS child FROM catalog_tables
    ), reached(table_name, hops, origin_table) USING KEY (table_name) AS (
        SELECT table_name, 0, table_name FROM catalog_tables WHERE table_name IN {TAGGED_TABLES}
        UNION ALL
        SELECT child, min(hops) + 1, min(origin_table)
        FROM reached JOIN edges ON parent = table_name
        WHERE child NOT IN (SELECT table_name FROM recurring.reached) GROUP BY child
    )
    SELECT * FROM reached WHERE hops > 0
"""


def check_governed_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    governed: Mapping[str, Iterable[str]] = GOVERNED_TAGS,
) -> DataFrame:
    """Find tags, policies and statements with a disallowed tag key or value before a rollout."""
    dataset = Dataset(spark, data_dir)
    input_dfs = dataset[TAG_ASSIGNMENTS], dataset[ROW_POLICIES], dataset[POLICY_CHANGES]
    return reports.find_governed_tag_violations(*input_dfs, governed)


CHECK_GOVERNED_TAGS_SQL = f"""
    WITH entries(kind, entry_id, target_name, tag_key, tag_value) AS (
        SELECT 'tag', assignment_id, table_name, tag_key, tag_value FROM tag_assignments
        UNION ALL
        SELECT 'policy', policy_id, target_name, tag_key, tag_value FROM row_policies
        UNION ALL
        SELECT 'statement', statement_id, target_name, tag_key, tag_value FROM policy_changes
        WHERE change_kind = 'create'
    ), trimmed AS (
        SELECT *, coalesce({strip_whitespace_sql('tag_key')}, '') AS k, {tag_value('tag_value')} AS v
        FROM entries
    )
    SELECT * EXCLUDE (k, v), CASE
        WHEN k NOT IN ('abac', 'abac_pii_types') THEN if(kind = 'tag', NULL, 'ungoverned_key')
        WHEN v = '' AND kind <> 'tag' THEN NULL
        WHEN if(k = 'abac', v <> 'true', v NOT IN ('ssn', 'address')) THEN 'value_not_allowed'
    END AS reason
    FROM trimmed WHERE reason IS NOT NULL
"""
