"""Resolve tags and policies into row filters on tables.

Filter columns are resolved in Spark, so the tag and policy tables can be of any size. Only the
result is collected to the driver, and it is limited to columns and grantees of the tables read.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import as_column
from rowguard.operators.access import RowFilter, sum_row_counts
from rowguard.operators.policies import (
    resolve_subject_columns,
    filter_policies_for_user,
)
from rowguard.operators.rows import prepend_literal_columns, union_all
from rowguard.operators.tags import Tag, find_tagged_tables

log = logging.getLogger(__name__)


def filter_by_tag(
    df: DataFrame,
    table_name: str,
    tags: DataFrame,
    tag: Tag,
    crosswalk: DataFrame,
    user: str,
) -> DataFrame:
    """Return the rows visible to `user`, filtering on the single column tagged with `tag`.

    If zero or multiple columns match, log a warning and return no rows.
    """
    row_filter = RowFilter.for_user(crosswalk, user)
    is_table_column = (F.col("table_name") == table_name) & F.col("column_name").isin(
        *df.columns
    )
    tagged_columns = (
        tags.filter(is_table_column & tag.matches()).select("column_name").collect()
    )
    if len(tagged_columns) != 1:
        log.warning(
            "Refusing to read %s: %d columns carry %s",
            table_name,
            len(tagged_columns),
            tag,
        )
        return df.limit(0)
    return row_filter.visible(df, tagged_columns[0].column_name)


@dataclass(frozen=True)
class ProtectedTable:
    """A table with the row filter and subject columns that apply to one user."""

    _rows: DataFrame
    _filter: RowFilter
    subject_columns: tuple[str, ...]

    def visible(self, condition: Column | None = None) -> DataFrame:
        """Return the rows visible to the user, optionally filtered by `condition`."""
        df = self._rows if condition is None else self._rows.filter(condition)
        return self._filter.visible(df, *self.subject_columns)

    def tally(self, *columns: str) -> DataFrame:
        """Return the visible values of a few narrow `columns`, for counting with `sum_row_counts`."""
        required_columns = dict.fromkeys((*columns, *self.subject_columns))
        projected_df = self._rows.select(*map(as_column, required_columns))
        return self._filter.visible_tally(projected_df, *self.subject_columns)

    def row_count(self, alias: str = "row_count") -> DataFrame:
        """Return the visible row count as a single-row DataFrame."""
        return self.tally().agg(sum_row_counts().alias(alias))


class PolicyRequirement(NamedTuple):
    """The column to filter on for members of `grantees`; None denies access to all rows."""

    subject_column: str | None
    grantees: list[str]


@dataclass(frozen=True)
class AccessRules:
    """The tags, policies, group memberships and crosswalk that determine row visibility.

    A row must pass every policy that applies to the user; if none applies, the table is not
    filtered. Enforcement fails closed: a table returns no rows if an applicable policy matches
    zero or multiple columns, or if the table is tagged with `withhold_tag` and has no policy at all.
    """

    tags: DataFrame
    policies: DataFrame
    group_members: DataFrame
    crosswalk: DataFrame
    withhold_tag: Tag | None = None

    def apply(
        self,
        schema: str,
        tables: Mapping[str, DataFrame],
        user: str,
        *,
        strict: bool = False,
    ) -> dict[str, ProtectedTable]:
        """Apply the access rules for `user` to each of a schema's `tables`."""
        row_filter = RowFilter.for_user(self.crosswalk, user, strict=strict)
        protected_tables = {}
        for name, requirements in self.demands(schema, tables, user).items():
            columns = (
                {None}
                if requirements is None
                else {req.subject_column for req in requirements}
            )
            if None in columns:
                log.warning(
                    "Refusing to read %s.%s: its policy is missing or broken",
                    schema,
                    name,
                )
                protected_tables[name] = ProtectedTable(
                    tables[name].limit(0), row_filter, ()
                )
            else:
                protected_tables[name] = ProtectedTable(
                    tables[name], row_filter, tuple(sorted(columns))
                )
        return protected_tables

    def demands(
        self, schema: str, tables: Mapping[str, DataFrame], user: str | None
    ) -> dict[str, list[PolicyRequirement] | None]:
        """Return each table's policy requirements for `user`, or for all users if `user` is None.

        Withheld tables map to None.
        """
        short_names = {f"{schema}.{name}": name for name in tables}
        tags = self.tags.filter(F.col("table_name").isin(*short_names))
        policies = _policies_per_table(self.policies, schema, list(short_names))
        applicable_policies = (
            policies
            if user is None
            else filter_policies_for_user(policies, self.group_members, user)
        )
        columns_json = json.dumps(
            {full_name: tables[name].columns for full_name, name in short_names.items()}
        )
        table_columns = F.from_json(F.lit(columns_json), "map<string,array<string>>")[
            F.col("table_name")
        ]
        column_tags = tags.filter(F.array_contains(table_columns, F.col("column_name")))
        findings = [
            prepend_literal_columns(
                resolve_subject_columns(applicable_policies, column_tags),
                finding="filter",
            ),
            prepend_literal_columns(policies.select("table_name"), finding="policy"),
        ]
        if self.withhold_tag is not None:
            findings.append(
                prepend_literal_columns(
                    find_tagged_tables(tags, self.withhold_tag), finding="withheld"
                )
            )
        requirements = {name: [] for name in tables}
        for table_name, requirement_rows, is_withheld in _summarize_findings(
            union_all(findings)
        ).collect():
            requirements[short_names[table_name]] = (
                None
                if is_withheld
                else [PolicyRequirement(*row) for row in requirement_rows]
            )
        return requirements


def _summarize_findings(findings: DataFrame) -> DataFrame:
    """Aggregate findings into each table's policy requirements and whether it is withheld."""
    finding = F.col("finding")
    requirement = F.when(
        finding == "filter", F.struct("subject_column", F.sort_array("grantees"))
    )
    lacks_policy = F.bool_and(finding == "withheld")
    return findings.groupBy("table_name").agg(
        F.sort_array(F.collect_set(requirement)), lacks_policy
    )


def _policies_per_table(
    policies: DataFrame, schema: str, table_names: list[str]
) -> DataFrame:
    """Explode table- and schema-level policies into one row per policy and `table_name`."""
    target = F.col("target_name")
    target_tables = F.when(target == schema, F.lit(table_names)).otherwise(
        F.array(target)
    )
    relevant_policies = policies.filter(target.isin(schema, *table_names))
    return relevant_policies.withColumn("table_name", F.explode(target_tables))
