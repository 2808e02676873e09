"""A schema with persisted tags, policies and group memberships."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.concurrency import run_concurrently
from rowguard.errors import StatementRejectedError
from rowguard.governance import views
from rowguard.governance.enforcement import AccessRules, ProtectedTable
from rowguard.governance.sql import (
    ACCESS_FUNCTION,
    depends_on_session_user,
    run_sql,
    store_access_function,
)
from rowguard.operators.access import get_session_user
from rowguard.operators.groups import EVERYONE
from rowguard.operators.policies import (
    POLICY_KEY,
    Policy,
    apply_rollout,
    drop_policies,
    plan_rollout,
)
from rowguard.operators.tags import Tag, add_tags, find_tagged_tables
from rowguard.schemas import (
    CROSSWALK,
    GROUP_MEMBERS,
    ROW_POLICIES,
    TAG_ASSIGNMENTS,
    TAGS,
)
from rowguard.sources.dataset import Dataset
from rowguard.sources.literals import create_literal_df
from rowguard.sources.versioned import VersionedTable
from rowguard.sources.warehouse import Warehouse

# Default group, used until group memberships are stored.
ALL_USERS = {
    "group_name": "account users",
    "member_kind": "user",
    "member_name": EVERYONE,
}


class PolicyDecision(NamedTuple):
    """A policy's rollout outcome for one table (created, replaced or refused) and the reason."""

    table_name: str
    matching_columns: int
    subject_column: str | None
    grantee: str | None
    outcome: str

    @property
    def is_accepted(self) -> bool:
        return self.outcome != "refused"


class ProtectedSchema:
    """Enforces the access rules stored in `rules_folder` on the tables of `source`.

    Table names are unqualified. Every read uses the current policies and crosswalk, so changing
    them does not require rewriting protected rows. A table tagged with `withhold_tag` that has no
    policy yet fails closed and returns no rows.

    In a `Warehouse`, querying a table directly in SQL returns the same rows as `read` does for the
    session user. Tags and policies refer to the schema by `name`, which defaults to the source's.
    """

    def __init__(
        self,
        source: Warehouse | Dataset,
        rules_folder: str,
        withhold_tag: Tag | None = None,
        name: str | None = None,
    ):
        self.source = source
        self.name = name or source.schema
        self._spark = source.spark
        self._withhold_tag = withhold_tag
        self._tags, self._policies, self._groups = (
            VersionedTable(self._spark, f"{rules_folder}/{table.name}", table.ddl)
            for table in (TAGS, ROW_POLICIES, GROUP_MEMBERS)
        )
        self._released = VersionedTable(
            self._spark, f"{rules_folder}/released", "table_name string"
        )
        # Without a persistent metastore, the views must be recreated in each new session.
        if (
            isinstance(source, Warehouse)
            and self._tags.exists()
            and not self._has_function()
        ):
            self.refresh_guards()

    def full_name(self, table: str) -> str:
        """Return the schema-qualified table name used by tags and policies."""
        return f"{self.name}.{self.source.stored_name(table)}"

    def tags(self) -> DataFrame:
        return self._tags.read()

    def policies(self) -> DataFrame:
        return self._policies.read()

    def group_members(self) -> DataFrame:
        if self._groups.exists():
            return self._groups.read()
        return create_literal_df(self._spark, [ALL_USERS], GROUP_MEMBERS.ddl)

    def set_group_members(self, group_members: DataFrame) -> None:
        """Replace the groups that policies can be granted to."""
        self._groups.write(group_members.select(*GROUP_MEMBERS.columns))
        self.refresh_guards()

    def assign_tags(self, assignments: DataFrame) -> None:
        """Store tag assignments without overwriting the values of existing keys."""
        self._tags.write(add_tags(self.tags(), assignments))
        self.refresh_guards()

    def set_tags(self, tags: Iterable[tuple[str, str | None, Tag]]) -> None:
        """Store (table, column, tag) tuples, where column is None for a table-level tag."""
        rows = (
            (self.full_name(table), column, tag.key, tag.value)
            for table, column, tag in tags
        )
        assignments = (
            dict(zip(TAGS.columns, row), assignment_id=n) for n, row in enumerate(rows)
        )
        self.assign_tags(
            create_literal_df(self._spark, assignments, TAG_ASSIGNMENTS.ddl)
        )

    def tagged(self, tables: Sequence[str], tag: Tag) -> list[str]:
        """Return the subset of `tables` that have `tag` as a table-level tag."""
        short_names = {self.full_name(table): table for table in tables}
        tagged_df = find_tagged_tables(self.tags(), tag).filter(
            F.col("table_name").isin(*short_names)
        )
        return sorted(short_names[row.table_name] for row in tagged_df.collect())

    def protect(
        self,
        tables: Sequence[str],
        policy: Policy = Policy(),
        superseding: Sequence[str] = (),
    ) -> dict[str, PolicyDecision]:
        """Upsert `policy` on the tables in a single write and return the decision for each.

        Tables where it is rejected keep their existing policies. Policies named in `superseding`
        are dropped from tables where it is accepted, and from the schema if it is accepted on all.
        """
        if not tables:
            return {}
        catalog = self._catalog(tables)
        policies = self.policies()
        plan = plan_rollout(
            catalog, self.tags(), policies, self.group_members(), policy
        )
        decisions = {row.table_name: PolicyDecision(*row) for row in plan.collect()}
        targets = [name for name, decision in decisions.items() if decision.is_accepted]
        if len(targets) == len(decisions):
            targets.append(self.name)
        if targets:
            decision_rows = (decision._asdict() for decision in decisions.values())
            rollout = create_literal_df(self._spark, decision_rows, plan.schema.toDDL())
            remaining_policies = drop_policies(
                policies, self._policy_keys(targets, superseding)
            )
            self._policies.write(apply_rollout(remaining_policies, rollout, policy))
        self.refresh_guards()
        return {table: decisions[self.full_name(table)] for table in tables}

    def drop_policy(self, policy_name: str, table: str | None = None) -> None:
        """Drop a policy, if it exists, from `table`, or from the schema if `table` is None.

        Dropping a table's last policy explicitly opens access, so it is no longer withheld. Its
        tags are kept, so audits and rollouts still find it.
        """
        target = self.name if table is None else self.full_name(table)
        policies = self.policies()
        keys_to_drop = self._policy_keys([target], [policy_name])
        if policies.join(keys_to_drop, list(POLICY_KEY)).isEmpty():
            return
        if table is not None:
            released_df = create_literal_df(
                self._spark, [{"table_name": target}], "table_name string"
            )
            self._released.write(self._released.read().union(released_df).distinct())
        self._policies.write(drop_policies(policies, keys_to_drop))
        self.refresh_guards()

    def refresh_guards(self) -> None:
        """Rebuild the guard view under the name of each table that the stored rules apply to.

        Runs automatically after every change made through this class. Call it after writing a
        table that already has tags or policies, or after adding columns.
        """
        warehouse = self.source
        if not isinstance(warehouse, Warehouse) or not warehouse.has_table(
            CROSSWALK.name
        ):
            return
        if not warehouse.has_table(views.MANY_EXCLUSIONS):
            views.refresh_exclusion_views(warehouse)
        if memberships_path := self._groups.path():
            warehouse.attach(views.MEMBERSHIPS_TABLE, memberships_path)
        all_user_groups = [] if memberships_path else [ALL_USERS["group_name"]]
        table_names = [
            name
            for name in warehouse.table_names()
            if name not in views.SUPPORTING_TABLES
        ]
        requirements = table_names and self._rules().demands(
            self.name, self._unfiltered(table_names), user=None
        )
        for table in table_names:
            if requirements[table] != [] or warehouse.is_guarded(table):
                warehouse.set_guard(
                    table,
                    views.build_guard_clauses(
                        warehouse, requirements[table], all_user_groups
                    ),
                )
        store_access_function(warehouse)

    def open_tables(
        self, tables: Sequence[str], user: str | None = None, *, strict: bool = False
    ) -> dict[str, ProtectedTable]:
        """Load tables with the current access rules for `user` (default: the session user)."""
        user = get_session_user(self._spark) if user is None else user
        unfiltered_tables = self._unfiltered(tables)
        protected_tables = self._rules().apply(
            self.name, unfiltered_tables, user, strict=strict
        )
        return {
            table: protected_tables[self.source.stored_name(table)] for table in tables
        }

    def read(
        self, table: str, user: str | None = None, *, strict: bool = False
    ) -> DataFrame:
        """Return the rows of a table that are visible to `user`."""
        return self.open_tables([table], user, strict=strict)[table].visible()

    def sql(
        self, query: str, tables: Sequence[str], user: str | None = None
    ) -> DataFrame:
        """Run a query in which unqualified names of `tables` resolve to the rows visible to `user`.

        Any other reference to a protected table resolves to its guard view, which filters for the
        session user. Such a query is rejected unless `user` is the session user.
        """
        visible_tables = {
            name: table.visible()
            for name, table in self.open_tables(tables, user).items()
        }
        result_df = run_sql(self._spark, query, visible_tables)
        if depends_on_session_user(result_df) and user not in (
            None,
            get_session_user(self._spark),
        ):
            raise StatementRejectedError(
                f"the query would be answered for the session's identity and not for {user}; "
                "name protected tables without their schema"
            )
        return result_df

    def _has_function(self) -> bool:
        return self._spark.catalog.functionExists(
            self.source.qualified(ACCESS_FUNCTION)
        )

    def _rules(self) -> AccessRules:
        tags = self.tags()
        crosswalk = self.source.read(CROSSWALK.name)
        if self._released.exists():
            is_released = (F.col("table_name") == F.col("released")) & F.col(
                "column_name"
            ).isNull()
            tags = tags.join(
                self._released.read().toDF("released"), is_released, "left_anti"
            )
        return AccessRules(
            tags, self.policies(), self.group_members(), crosswalk, self._withhold_tag
        )

    def _unfiltered(self, tables: Sequence[str]) -> dict[str, DataFrame]:
        table_names = list(dict.fromkeys(map(self.source.stored_name, tables)))
        read_actions = (partial(self.source.read, name) for name in table_names)
        return dict(zip(table_names, run_concurrently(self._spark, *read_actions)))

    def _catalog(self, tables: Sequence[str]) -> DataFrame:
        entries = (
            {"table_name": self.full_name(name), "column_names": df.columns}
            for name, df in self._unfiltered(tables).items()
        )
        return create_literal_df(
            self._spark, entries, "table_name string, column_names array<string>"
        )

    def _policy_keys(
        self, targets: Sequence[str], policy_names: Sequence[str]
    ) -> DataFrame:
        keys = (dict(zip(POLICY_KEY, key)) for key in product(targets, policy_names))
        return create_literal_df(
            self._spark, keys, "target_name string, policy_name string"
        )
