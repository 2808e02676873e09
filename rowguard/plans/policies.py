"""Plans for managing tags and row policies and enforcing them on table reads."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.concurrency import run_concurrently
from rowguard.governance.enforcement import AccessRules, filter_by_tag
from rowguard.governance.schema import ProtectedSchema
from rowguard.jobs.protection import protect_tagged, roll_out_policy
from rowguard.jobs.settings import RULES_FOLDER
from rowguard.operators.policies import (
    POLICY_KEY,
    apply_statements,
    drop_policies,
    resolve_grantees,
)
from rowguard.operators.rows import (
    prepend_literal_columns,
    combine_single_rows,
    union_all,
)
from rowguard.operators.tags import (
    PROTECTED_TABLE_TAG,
    SUBJECT_COLUMN_TAG,
    Tag,
    resolve_effective_tags,
    has_valid_key,
)
from rowguard.plans.defaults import (
    DEFAULT_READER,
    resolve_output_folder,
    build_isolated_schema_settings,
)
from rowguard.plans.fragments import (
    EFFECTIVE_TAGS,
    TAGGED_TABLES,
    column_names_sql,
    hidden,
    strip_whitespace_sql,
    tag_value,
    is_valid_key_sql,
    column_value_sql,
)
from rowguard.schemas import (
    CATALOG_TABLES,
    CROSSWALK,
    DEMOGRAPHICS,
    ENCOUNTERS,
    GROUP_MEMBERS,
    PATIENT_TABLES,
    POLICY_CHANGES,
    ROW_POLICIES,
    TAG_ASSIGNMENTS,
    Table,
)
from rowguard.sources.dataset import Dataset
from rowguard.sources.folders import write_folder, write_folders


def retag_keeps_first(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the effective tags, quarantining assignments with invalid keys."""
    assignments_df = Dataset(spark, data_dir)[TAG_ASSIGNMENTS]
    return write_folders(
        resolve_output_folder(spark, output_dir),
        tags=resolve_effective_tags(assignments_df.filter(has_valid_key())),
        invalid_requests=assignments_df.filter(~has_valid_key()),
    )["tags"]


RETAG_KEEPS_FIRST_SQL = (
    f"SELECT * FROM {EFFECTIVE_TAGS} WHERE {is_valid_key_sql('tag_key')}"
)


def _read_by_tag(dataset: Dataset, table: Table, tag: Tag, user: str) -> DataFrame:
    tags_df = resolve_effective_tags(dataset[TAG_ASSIGNMENTS])
    qualified_name = f"{dataset.schema}.{table.name}"
    return filter_by_tag(
        dataset[table], qualified_name, tags_df, tag, dataset[CROSSWALK], user
    )


def _subject_column_sql(table: Table, condition: str) -> str:
    return f"""(
        SELECT min(column_name) FROM {EFFECTIVE_TAGS}
        WHERE table_name = 'clinic.{table.name}' AND column_name IN {column_names_sql(table.name)}
          AND tag_key = 'abac_pii_types' AND {condition}
        HAVING count(*) = 1
    )"""


def _read_by_tag_sql(table: Table, condition: str) -> str:
    return f"""
        SELECT * EXCLUDE (subject)
        FROM (SELECT *, {_subject_column_sql(table, condition)} AS subject FROM {table.name}) t
        WHERE subject IS NOT NULL AND NOT {hidden(column_value_sql('t', 'subject', table.columns))}
    """


def filter_by_tag_key(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Return demographics visible to the user, resolving the subject column by tag key."""
    return _read_by_tag(
        Dataset(spark, data_dir), DEMOGRAPHICS, Tag(SUBJECT_COLUMN_TAG.key), user
    )


FILTER_BY_TAG_KEY_SQL = _read_by_tag_sql(DEMOGRAPHICS, "true")


def filter_by_tag_value(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Return encounters visible to the user, resolving the subject column by tag key and value."""
    return _read_by_tag(Dataset(spark, data_dir), ENCOUNTERS, SUBJECT_COLUMN_TAG, user)


_SSN_TAG_CONDITION = "tag_value = 'ssn'"

FILTER_BY_TAG_VALUE_SQL = _read_by_tag_sql(ENCOUNTERS, _SSN_TAG_CONDITION)


def protect_tagged_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_READER,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the row policy to each tagged table in the schema and count rows visible to the user.

    Tables are registered in a catalog schema at their existing locations. The schema's access
    rules are written to the output folder.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = build_isolated_schema_settings(spark, output_dir).open_warehouse(spark)
    rules_path = f"{warehouse.location}/{RULES_FOLDER}"
    schema = ProtectedSchema(warehouse, rules_path, PROTECTED_TABLE_TAG, dataset.schema)
    schema.assign_tags(dataset[TAG_ASSIGNMENTS])
    table_names = [table.name for table in (*PATIENT_TABLES, CROSSWALK)]
    run_concurrently(
        spark,
        *(partial(warehouse.attach, name, dataset.path(name)) for name in table_names),
    )
    return protect_tagged(schema, table_names, user)


PROTECT_TAGGED_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT 'clinic.{table.name}' AS table_name,
           CASE WHEN NOT tagged THEN 'untagged' WHEN found IS NULL THEN 'refused'
                ELSE 'protected' END AS status,
           if(tagged, found, NULL) AS subject_column, total_rows,
           if(tagged, filtered_rows, total_rows) AS visible_rows
    FROM (
        SELECT 'clinic.{table.name}' IN {TAGGED_TABLES} AS tagged,
               {_subject_column_sql(table, _SSN_TAG_CONDITION)} AS found,
               (SELECT count(*) FROM {table.name}) AS total_rows,
               (SELECT count(*) FROM ({_read_by_tag_sql(table, _SSN_TAG_CONDITION)})) AS filtered_rows
    )
    """ for table in (*PATIENT_TABLES, CROSSWALK))


def catalog_policy_rollout(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the row policy to each tagged table in the catalog and return per-table outcomes."""
    dataset = Dataset(spark, data_dir)
    return roll_out_policy(
        dataset[CATALOG_TABLES],
        resolve_effective_tags(dataset[TAG_ASSIGNMENTS]),
        dataset[ROW_POLICIES],
        dataset[GROUP_MEMBERS],
        resolve_output_folder(spark, output_dir),
    )


CATALOG_POLICY_ROLLOUT_SQL = f"""
    WITH subjects AS (
        SELECT c.table_name, count(t.column_name) AS matching_columns,
               if(count(t.column_name) = 1, min(t.column_name), NULL) AS subject_column,
               (SELECT arg_max(group_name, group_name = 'All account users') FROM group_members
                WHERE group_name IN ('All account users', 'account users')) AS grantee
        FROM catalog_tables c LEFT JOIN {EFFECTIVE_TAGS} t
          ON t.table_name = c.table_name AND list_contains(c.column_names, t.column_name)
         AND t.tag_key = 'abac_pii_types' AND t.tag_value = 'ssn'
        WHERE c.table_name IN {TAGGED_TABLES}
        GROUP BY c.table_name
    )
    SELECT *, CASE
        WHEN subject_column IS NULL OR grantee IS NULL THEN 'refused'
        WHEN table_name IN (
            SELECT target_name FROM row_policies WHERE policy_name = 'patient_row_filter')
        THEN 'replaced' ELSE 'created' END AS outcome
    FROM subjects
"""


def policy_grantee(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each new policy's grantee group; unresolved statements are also written as failed."""
    dataset = Dataset(spark, data_dir)
    create_statements_df = dataset[POLICY_CHANGES].filter(
        F.col("change_kind") == "create"
    )
    resolved_df = resolve_grantees(create_statements_df, dataset[GROUP_MEMBERS])
    failed_df = resolved_df.filter(F.col("grantee").isNull()).select(
        *create_statements_df.columns
    )
    write_folder(
        failed_df, f"{resolve_output_folder(spark, output_dir)}/failed_statements"
    )
    return resolved_df.select(
        "statement_id", "grantee", "candidate_no", "covers_everyone"
    )


POLICY_GRANTEE_SQL = """
    WITH chosen AS (
        SELECT statement_id, min(n)::INTEGER AS candidate_no, arg_min(name, n) AS grantee
        FROM (
            SELECT statement_id, unnest(grantee_candidates) AS name,
                   generate_subscripts(grantee_candidates, 1) AS n
            FROM policy_changes
        )
        WHERE name IN (SELECT group_name FROM group_members) GROUP BY statement_id
    )
    SELECT statement_id, grantee, candidate_no, if(grantee IS NULL, NULL, grantee IN (
        SELECT group_name FROM group_members WHERE member_kind = 'user' AND member_name = '*'
    )) AS covers_everyone
    FROM policy_changes LEFT JOIN chosen USING (statement_id) WHERE change_kind = 'create'
"""


def apply_policy(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply create and drop statements, quarantine rejected ones, and return updated policies."""
    dataset = Dataset(spark, data_dir)
    results = apply_statements(
        dataset[ROW_POLICIES], dataset[POLICY_CHANGES], dataset[GROUP_MEMBERS]
    )
    output_tables = write_folders(
        resolve_output_folder(spark, output_dir),
        row_policies=results.policies,
        refused_statements=results.refused,
    )
    columns = (*POLICY_KEY, "grantee", "tag_key", "tag_value", "statement_id")
    return output_tables["row_policies"].select(*columns)


APPLY_POLICY_SQL = f"""
    WITH final AS (
        SELECT * FROM policy_changes LEFT JOIN ({POLICY_GRANTEE_SQL}) USING (statement_id)
        WHERE change_kind = 'drop' OR (grantee IS NOT NULL AND {is_valid_key_sql('tag_key')})
        QUALIFY statement_id = max(statement_id) OVER (PARTITION BY target_name, policy_name)
    )
    SELECT target_name, policy_name, grantee, tag_key, tag_value, NULL::BIGINT AS statement_id
    FROM row_policies ANTI JOIN final USING (target_name, policy_name)
    UNION ALL
    SELECT target_name, policy_name, grantee, {strip_whitespace_sql('tag_key')}, {tag_value('tag_value')},
           statement_id
    FROM final WHERE change_kind = 'create'
"""


def _load_access_rules(dataset: Dataset) -> AccessRules:
    tags_df = resolve_effective_tags(dataset[TAG_ASSIGNMENTS])
    return AccessRules(
        tags_df, dataset[ROW_POLICIES], dataset[GROUP_MEMBERS], dataset[CROSSWALK]
    )


def _policy_filtered_sql(table: Table, policies_sql: str) -> str:
    return f"""(
        WITH filters AS (
            SELECT if(count(t.column_name) = 1, min(t.column_name), NULL) AS subject
            FROM {policies_sql} p LEFT JOIN (
                SELECT * FROM {EFFECTIVE_TAGS}
                WHERE table_name = 'clinic.{table.name}' AND column_name IN {column_names_sql(table.name)}
            ) t ON t.tag_key = {strip_whitespace_sql('p.tag_key')}
               AND {tag_value('p.tag_value')} IN ('', t.tag_value)
            WHERE p.target_name IN ('clinic', 'clinic.{table.name}') AND p.grantee IN (
                SELECT group_name FROM group_members
                WHERE member_kind = 'user' AND member_name IN ('{DEFAULT_READER}', '*'))
            GROUP BY p.policy_id
        )
        SELECT * FROM {table.name} r WHERE NOT EXISTS (
            SELECT 1 FROM filters
            WHERE subject IS NULL OR {hidden(column_value_sql('r', 'subject', table.columns))})
    )"""


def stacked_policy_read(
    spark: SparkSession, data_dir: str, *, user: str = DEFAULT_READER
) -> DataFrame:
    """Return encounters that satisfy every policy applying to the user's groups."""
    dataset = Dataset(spark, data_dir)
    protected_tables = _load_access_rules(dataset).apply(
        dataset.schema, {ENCOUNTERS.name: dataset[ENCOUNTERS]}, user
    )
    return (
        protected_tables[ENCOUNTERS.name]
        .visible()
        .select("encounter_id", "subject_ref", "guarantor_ref")
    )


STACKED_POLICY_READ_SQL = f"""
    SELECT encounter_id, subject_ref, guarantor_ref
    FROM {_policy_filtered_sql(ENCOUNTERS, 'row_policies')}
"""


def drop_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_READER,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply drop statements and count the user's visible rows per table before and after."""
    dataset = Dataset(spark, data_dir)
    rules = _load_access_rules(dataset)
    drop_statements_df = dataset[POLICY_CHANGES].filter(F.col("change_kind") == "drop")
    updated_rules = replace(
        rules, policies=drop_policies(rules.policies, drop_statements_df)
    )
    tables = {table.name: dataset[table] for table in PATIENT_TABLES}
    policies_path = f"{resolve_output_folder(spark, output_dir)}/{ROW_POLICIES.name}"
    tables_before, tables_after, _ = run_concurrently(
        spark,
        partial(rules.apply, dataset.schema, tables, user),
        partial(updated_rules.apply, dataset.schema, tables, user),
        partial(write_folder, updated_rules.policies, policies_path),
    )
    return union_all(
        prepend_literal_columns(
            combine_single_rows(
                tables_before[name].row_count("visible_before"),
                tables_after[name].row_count("visible_after"),
            ),
            table_name=f"{dataset.schema}.{name}",
        )
        for name in tables
    )


_REMAINING_POLICIES = """(
    SELECT * FROM row_policies
    ANTI JOIN (SELECT * FROM policy_changes WHERE change_kind = 'drop')
    USING (target_name, policy_name)
)"""

DROP_POLICY_SQL = " UNION ALL ".join(f"""
    SELECT 'clinic.{table.name}' AS table_name,
           (SELECT count(*) FROM {_policy_filtered_sql(table, 'row_policies')}) AS visible_before,
           (SELECT count(*) FROM {_policy_filtered_sql(table, _REMAINING_POLICIES)}) AS visible_after
    """ for table in PATIENT_TABLES)
