"""Jobs that apply the row-filter policy to tagged tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.governance.schema import ProtectedSchema
from rowguard.operators.policies import Policy, apply_rollout, plan_rollout
from rowguard.operators.rows import (
    prepend_literal_columns,
    row_count,
    combine_single_rows,
    union_all,
)
from rowguard.operators.tags import PROTECTED_TABLE_TAG, Tag, find_tagged_tables
from rowguard.schemas import ROW_POLICIES
from rowguard.sources.folders import write_folder
from rowguard.sources.versioned import VersionedTable


def protect_tagged(
    schema: ProtectedSchema,
    tables: Sequence[str],
    user: str,
    table_tag: Tag = PROTECTED_TABLE_TAG,
    policy: Policy = Policy(),
) -> DataFrame:
    """Apply `policy` to each table in `tables` that is tagged with `table_tag`.

    Protected tables keep their names and are filtered at read time for the querying user.
    Returns each table's `status` (protected, refused or untagged), its subject column, its total
    row count and the number of rows visible to `user`.
    """
    decisions = schema.protect(schema.tagged(tables, table_tag), policy)
    user_tables = schema.open_tables(tables, user)

    def summarize_table(table: str) -> DataFrame:
        status, column = "untagged", None
        if table in decisions and decisions[table].is_accepted:
            status = "protected"
            column = decisions[table].subject_column
        elif table in decisions:
            status = "refused"
        total_rows = row_count(schema.source.read(table), "total_rows")
        return prepend_literal_columns(
            combine_single_rows(
                total_rows, user_tables[table].row_count("visible_rows")
            ),
            table_name=schema.full_name(table),
            status=status,
            subject_column=F.lit(column).cast("string"),
        )

    return union_all(map(summarize_table, tables))


def roll_out_policy(
    catalog: DataFrame,
    tags: DataFrame,
    policies: DataFrame,
    group_members: DataFrame,
    output_dir: str,
    table_tag: Tag = PROTECTED_TABLE_TAG,
    policy: Policy = Policy(),
) -> DataFrame:
    """Upsert `policy` for all tagged tables in a catalog without collecting to the driver.

    Writes each table's outcome to ``rollout`` and upserts into ``row_policies``. That table is
    initialized from `policies` on the first run; reruns preserve anything written to it since.
    """
    policy_table = VersionedTable(
        catalog.sparkSession, f"{output_dir}/row_policies", ROW_POLICIES.ddl
    )
    if policy_table.exists():
        policies = policy_table.read()
    tagged_tables = catalog.join(
        find_tagged_tables(tags, table_tag), "table_name", "left_semi"
    )
    plan = plan_rollout(tagged_tables, tags, policies, group_members, policy)
    rollout = write_folder(plan, f"{output_dir}/rollout")
    policy_table.write(apply_rollout(policies, rollout, policy))
    return rollout
