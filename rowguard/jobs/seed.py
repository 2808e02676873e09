"""Jobs that load the patient tables into a schema and create a protected copy of each.

Every step overwrites its previous output, so an interrupted run can be completed by rerunning
the job. Until a step completes, readers see the previous rows with the previous filter.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.concurrency import run_concurrently
from rowguard.errors import PolicyRejectedError
from rowguard.governance.schema import ProtectedSchema
from rowguard.jobs.crosswalk import store_crosswalk
from rowguard.jobs.settings import PROTECTED_COPIES, JobSettings
from rowguard.operators.policies import Policy
from rowguard.operators.rows import (
    prepend_literal_columns,
    row_count,
    combine_single_rows,
    union_all,
)
from rowguard.schemas import CROSSWALK, SOURCE_TABLES
from rowguard.sources.csv_files import read_csv_table
from rowguard.sources.dataset import Dataset

log = logging.getLogger(__name__)

SEEDED_TABLES = (*(table.name for table in SOURCE_TABLES), *PROTECTED_COPIES)

# Filters from earlier deployments: a schema-level policy and a filter attached directly to a table.
LEGACY_FILTERS = ("patient_crosswalk_abac", "attached_row_filter")

StepListener = Callable[[str], None]


class SeedResult(NamedTuple):
    """The seeded schema, the job's user, and whether `policy` was applied or refused per copy."""

    schema: ProtectedSchema
    user: str
    policy: Policy
    outcomes: dict[str, str]

    def row_counts(self, names: Sequence[str] = SEEDED_TABLES) -> DataFrame:
        """Return each table's `row_count` as seen by the job's user; defaults to all five."""
        tables = self.schema.open_tables(names, self.user)
        return union_all(
            prepend_literal_columns(tables[name].row_count(), table_name=name)
            for name in tables
        )

    def copy_states(self) -> DataFrame:
        """Summarize each protected copy: stored and visible row counts, tag and policy counts,
        its column tag value, and the tag value its policy requires."""
        schema = self.schema
        tags, policies = schema.tags(), schema.policies()
        copies = schema.open_tables(list(PROTECTED_COPIES), self.user)
        has_tag_key = F.col("tag_key") == self.policy.column_tag.key
        column_tag_value = F.when(
            has_tag_key & F.col("column_name").isNotNull(), F.col("tag_value")
        )
        policy_tag_value = F.when(
            F.col("policy_name") == self.policy.name, F.col("tag_value")
        )

        def summarize_copy(copy: str) -> DataFrame:
            table_tags = tags.filter(F.col("table_name") == schema.full_name(copy))
            table_policies = policies.filter(
                F.col("target_name") == schema.full_name(copy)
            )
            state = combine_single_rows(
                row_count(schema.source.read(copy), "stored_rows"),
                copies[copy].row_count("visible_rows"),
                table_tags.agg(F.count("*"), F.max(column_tag_value)).toDF(
                    "tag_count", "tag_value"
                ),
                table_policies.agg(F.count("*"), F.max(policy_tag_value)).toDF(
                    "policy_count", "policy_value"
                ),
            )
            return prepend_literal_columns(
                state, table_name=copy, outcome=self.outcomes[copy]
            )

        return union_all(map(summarize_copy, PROTECTED_COPIES))


def _log_step(step: str) -> None:
    log.info("Finished step: %s", step)


def seed_from_csv(
    spark: SparkSession,
    settings: JobSettings,
    csv_dir: str,
    *,
    on_step: StepListener = _log_step,
) -> SeedResult:
    """Load ``<csv_dir>/<table>.csv`` for the three source tables; each may be a file or a folder.

    All three are validated before anything is written.
    """
    read_tasks = (
        partial(read_csv_table, spark, f"{csv_dir}/{table.name}.csv", table.required)
        for table in SOURCE_TABLES
    )
    tables = dict(
        zip(
            (table.name for table in SOURCE_TABLES),
            run_concurrently(spark, *read_tasks),
        )
    )
    return seed_from_tables(spark, settings, tables, on_step=on_step)


def seed_from_tables(
    spark: SparkSession,
    settings: JobSettings,
    tables: Mapping[str, DataFrame],
    *,
    on_step: StepListener = _log_step,
) -> SeedResult:
    """Write the three source tables and tagged, protected copies of demographics and claims.

    The copies are tagged before they are populated, so access is denied until their policy is
    saved. Saving it also registers the ``check_patient_access`` function and the views that call
    it. `on_step` is called after each step: ``tables and tags``, ``copies`` and ``policies``.
    """
    user = settings.user(spark)
    schema = settings.open_schema(spark)
    warehouse = schema.source
    base_names = {copy: base.name for copy, base in PROTECTED_COPIES.items()}

    _tag_copies(schema, settings)
    crosswalk = settings.bound(tables[CROSSWALK.name])
    store_crosswalk(
        warehouse, crosswalk, **{base: tables[base] for base in base_names.values()}
    )
    on_step("tables and tags")

    # Write the copies after the crosswalk so that new rows are never filtered by the old one.
    warehouse.overwrite_all(
        {copy: warehouse.read(base) for copy, base in base_names.items()}
    )
    on_step("copies")

    policy = Policy(settings.column_tag)
    outcomes = _protect_copies(schema, policy)
    on_step("policies")
    return SeedResult(schema, user, policy, outcomes)


def seed_in_place(
    spark: SparkSession, settings: JobSettings, dataset: Dataset
) -> SeedResult:
    """Seed the schema over existing Parquet tables without reading or writing their rows.

    A base table and its protected copy point to the same files, so the copy is not a snapshot.
    Only the crosswalk is rewritten. Without a persistent metastore, call this once per session.
    """
    user = settings.user(spark)
    schema = settings.open_schema(spark)
    warehouse = schema.source
    _tag_copies(schema, settings)
    store_crosswalk(warehouse, settings.bound(dataset[CROSSWALK]))
    for copy, base in PROTECTED_COPIES.items():
        for name in (base.name, copy):
            warehouse.attach(name, dataset.path(base.name))
    policy = Policy(settings.column_tag)
    return SeedResult(schema, user, policy, _protect_copies(schema, policy))


def _tag_copies(schema: ProtectedSchema, settings: JobSettings) -> None:
    schema.set_tags(
        (copy, column, tag)
        for copy, base in PROTECTED_COPIES.items()
        for column, tag in (
            (None, settings.table_tag),
            (base.subject_column, settings.column_tag),
        )
    )


def _protect_copies(schema: ProtectedSchema, policy: Policy) -> dict[str, str]:
    """Apply `policy` to each copy and return the outcomes.

    A rejection fails the job if no grantee group exists or the copy has no previous policy to
    fall back on. Otherwise it logs a warning.
    """
    decisions = schema.protect(
        list(PROTECTED_COPIES), policy, superseding=LEGACY_FILTERS
    )
    for copy, decision in decisions.items():
        if decision.is_accepted:
            continue
        if decision.grantee is None:
            raise PolicyRejectedError(
                f"none of the groups {policy.grantee_candidates} exists"
            )
        reason = (
            f"{decision.matching_columns} columns of {copy} carry {policy.column_tag}"
        )
        if (
            schema.policies()
            .filter(F.col("target_name") == schema.full_name(copy))
            .isEmpty()
        ):
            raise PolicyRejectedError(reason)
        log.warning("Keeping the previous policy: %s", reason)
    return {
        copy: "applied" if d.is_accepted else "refused" for copy, d in decisions.items()
    }
