"""Row-level access control in SQL: queries over protected tables, and the access-check function."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rowguard.functions.text import quote_identifier, sql_string
from rowguard.functions.values import EXCLUSION_FLAG_PATTERN
from rowguard.operators.access import RowFilter
from rowguard.schemas import CROSSWALK
from rowguard.sources.warehouse import Warehouse

ACCESS_FUNCTION = "check_patient_access"

# A scalar subquery becomes an outer join, where Spark can split skewed keys; EXISTS in a projection
# becomes an existence join, where it cannot. See `lookup_join` for the purpose of the hash.
_ACCESS_RULE_SQL = """(
    SELECT any(true)
    FROM (SELECT *, hash(patient_id) AS patient_hash FROM {source}) AS hidden
    WHERE hidden.patient_id = pid AND hidden.patient_hash = hash(pid) {condition}
) IS NULL"""


def as_subquery(query: str) -> str:
    """Wrap SQL in parentheses so that Spark's parser rejects any statement other than a query."""
    return f"(\n{query.strip().removesuffix(';')}\n)"


def depends_on_session_user(df: DataFrame) -> bool:
    """Return whether a query calls ``current_user()``, directly or through a view or function."""
    return "current_user()" in df._jdf.queryExecution().analyzed().treeString()


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query with each name in `tables` bound to its DataFrame.

    The names are CTEs scoped to this statement, not the session, so different users' statements
    cannot see each other's tables, even across threads. The query can still reference any other
    table; use a `SqlSandbox` to prevent that.
    """

    def escape_braces(text: str) -> str:
        return text.replace("{", "{{").replace("}", "}}")

    placeholders = {f"table_{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{escape_braces(quote_identifier(name))} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, placeholders)
    )
    return spark.sql(f"WITH {ctes} {escape_braces(as_subquery(query))}", **placeholders)


def build_exclusions_query(crosswalk: str, user_expr: str, *, broadcast: bool) -> str:
    """Build SQL selecting the excluded `patient_id`s for `user_expr` from the `crosswalk` table."""
    hint = "/*+ BROADCAST(own) */" if broadcast else ""
    return (
        f"SELECT {hint} CAST(patient_id AS STRING) AS patient_id FROM {crosswalk} AS own "
        f"WHERE staff_email = {user_expr} AND is_excluded RLIKE r'{EXCLUSION_FLAG_PATTERN}'"
    )


def register_access_function(
    spark: SparkSession, crosswalk: str, user: str, name: str = ACCESS_FUNCTION
) -> None:
    """Create or replace a temporary function ``name(pid)`` that checks if `user` can see a patient.

    `crosswalk` is a SQL table name, so every statement resolves it again; a DataFrame would keep
    its original file listing. The user's exclusions are sized at registration and broadcast if
    small enough, to avoid shuffling the filtered table.
    """
    use_broadcast = RowFilter.for_user(
        spark.sql(f"FROM {crosswalk}"), user
    ).is_broadcast
    view = quote_identifier(f"{name}_hidden_patients")
    query = build_exclusions_query(crosswalk, sql_string(user), broadcast=use_broadcast)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_identifier(name)}(pid STRING) RETURNS BOOLEAN "
        f"RETURN {_ACCESS_RULE_SQL.format(source=view, condition='')}"
    )


def store_access_function(warehouse: Warehouse, name: str = ACCESS_FUNCTION) -> None:
    """Create or replace the persistent function ``name(pid[, reader])`` on the schema's crosswalk.

    `reader` defaults to the user of the calling session.
    """
    exclusion_filter = f"AND hidden.staff_email = reader AND hidden.is_excluded RLIKE r'{EXCLUSION_FLAG_PATTERN}'"
    rule = _ACCESS_RULE_SQL.format(
        source=warehouse.qualified(CROSSWALK.name), condition=exclusion_filter
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE FUNCTION {warehouse.qualified(name)}"
        f"(pid STRING, reader STRING DEFAULT current_user()) RETURNS BOOLEAN RETURN {rule}"
    )
