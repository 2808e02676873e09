"""Catalog views that apply the session user's row filters to plain SQL queries.

Each view takes its table's name and anti-joins the user's exclusions, which are themselves views
over the stored crosswalk. Spark cannot infer from the crosswalk's size whether one user's
exclusions can be broadcast, so they are sized whenever the crosswalk is written. One exclusion view
has a broadcast hint and the other serves users over the broadcast threshold; for any given user,
the optimizer prunes the view that does not apply.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import functions as F

from rowguard.functions.text import quote_identifier, sql_string
from rowguard.functions.values import excludes
from rowguard.governance.enforcement import PolicyRequirement
from rowguard.governance.sql import build_exclusions_query
from rowguard.operators.access import patient_id_bytes
from rowguard.operators.groups import EVERYONE
from rowguard.operators.joins import can_broadcast
from rowguard.schemas import CROSSWALK
from rowguard.session import get_broadcast_threshold
from rowguard.sources.warehouse import Warehouse

FEW_EXCLUSIONS = "reader_exclusions_few"
MANY_EXCLUSIONS = "reader_exclusions_many"
MEMBERSHIPS_TABLE = "policy_group_members"

# The views depend on these tables, so they are never row-filtered themselves.
SUPPORTING_TABLES = (CROSSWALK.name, MEMBERSHIPS_TABLE)

_MAX_LISTED_READERS = 1000


def _build_in_predicate(expr: str, values: Iterable[str]) -> str:
    literals = ", ".join(map(sql_string, values))
    return f"{expr} IN ({literals})" if literals else "false"


def refresh_exclusion_views(warehouse: Warehouse) -> None:
    """Compute the size of each user's exclusions and recreate both views over the stored crosswalk.

    If more than `_MAX_LISTED_READERS` users exceed the broadcast threshold, all users get the
    non-broadcast view.
    """
    crosswalk_df = warehouse.read(CROSSWALK.name)
    exclusions = crosswalk_df.filter(excludes()).dropna(subset="staff_email")
    sizes = exclusions.groupBy("staff_email").agg(patient_id_bytes().alias("bytes"))
    oversized_df = sizes.filter(
        F.col("bytes") > get_broadcast_threshold(warehouse.spark)
    )
    oversized_rows = (
        []
        if can_broadcast(crosswalk_df)
        else oversized_df.take(_MAX_LISTED_READERS + 1)
    )
    users = [row.staff_email for row in oversized_rows]
    is_oversized = (
        "true"
        if len(users) > _MAX_LISTED_READERS
        else _build_in_predicate("current_user()", users)
    )
    crosswalk_table = warehouse.qualified(CROSSWALK.name)
    for view, predicate in (
        (FEW_EXCLUSIONS, f"NOT {is_oversized}"),
        (MANY_EXCLUSIONS, is_oversized),
    ):
        query = build_exclusions_query(
            crosswalk_table, "current_user()", broadcast=view == FEW_EXCLUSIONS
        )
        warehouse.set_view(view, f"{query} AND {predicate}")


def build_guard_clauses(
    warehouse: Warehouse,
    requirements: Sequence[PolicyRequirement] | None,
    public_groups: Iterable[str],
) -> str:
    """Build the JOIN and WHERE clauses that filter ``guarded`` to the rows the user can see."""
    if requirements is None:
        return "WHERE false"

    def build_membership_predicate(grantees: Sequence[str]) -> str:
        if not set(grantees).isdisjoint(public_groups):
            return "true"
        if not warehouse.has_table(MEMBERSHIPS_TABLE):
            return "false"
        return (
            f"EXISTS (SELECT 1 FROM {warehouse.qualified(MEMBERSHIPS_TABLE)} WHERE member_kind = 'user' "
            f"AND member_name IN (current_user(), '{EVERYONE}') "
            f"AND {_build_in_predicate('group_name', grantees)})"
        )

    joins, conditions = [], ["true"]
    for column, grantees in requirements:
        if column is None:
            conditions.append(f"NOT {build_membership_predicate(grantees)}")
            continue
        join_key = f"CAST(guarded.{quote_identifier(column)} AS STRING)"
        for view in (FEW_EXCLUSIONS, MANY_EXCLUSIONS):
            alias = f"hidden_{len(joins)}"
            subquery = f"SELECT * FROM {warehouse.qualified(view)} WHERE {build_membership_predicate(grantees)}"
            # See `lookup_join` for the purpose of the hash.
            joins.append(
                f"ANTI JOIN ({subquery}) AS {alias}(id) "
                f"ON hash({alias}.id) = hash({join_key}) AND {alias}.id = {join_key}"
            )
    return f"{' '.join(joins)} WHERE {' AND '.join(conditions)}"
