"""Sandboxed SQL execution for untrusted users.

A lazy row filter is not safe when the user controls the query. Spark may evaluate their predicate
before the filter, so an error raised on a hidden row can leak its values. The sandbox therefore
materializes the visible rows first and runs the SQL in a session that can access only those rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.errors import StatementRejectedError
from rowguard.functions.text import as_column, quote_identifier
from rowguard.governance.sql import as_subquery
from rowguard.sources.folders import is_complete, write_folders

_LOCKED_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.scripting.enabled": "false",
    # Query plans are inspected as strings, so they must not be truncated.
    "spark.sql.maxPlanStringLength": str(2**31 - 16),
}

# Built-in functions that can call arbitrary Java methods or read a schema from an arbitrary file.
_BLOCKED_FUNCTIONS = (
    "reflect",
    "try_reflect",
    "java_method",
    "from_xml",
    "schema_of_xml",
    "from_avro",
    "to_avro",
    "schema_of_avro",
    "from_protobuf",
    "to_protobuf",
)

_CATALOG_SETTING_PREFIX = "spark.sql.catalog."
_DISABLED_CATALOG_CLASS = "catalogs.are.unavailable.in.a.Sandbox"


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session whose SQL cannot load catalogs or read file paths."""
    session = spark.newSession()
    catalog_keys = {
        name for name in session.conf.getAll if name.startswith(_CATALOG_SETTING_PREFIX)
    }
    for name in catalog_keys | {f"{_CATALOG_SETTING_PREFIX}spark_catalog"}:
        session.conf.set(name, _DISABLED_CATALOG_CLASS)
    for name, value in _LOCKED_SETTINGS.items():
        session.conf.set(name, value)
    registry = session._jsparkSession.sessionState().functionRegistry()
    for name in _BLOCKED_FUNCTIONS:
        registry.dropFunction(
            session._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        )
    return session


def _repartition_by_content(df: DataFrame) -> DataFrame:
    """Repartition and sort by row hash, as the source layout would leak where rows were removed."""
    hashable_columns = (
        as_column(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    rebalanced_df = df.withColumn("_place", F.xxhash64(*hashable_columns)).hint(
        "rebalance", "_place"
    )
    return rebalanced_df.sortWithinPartitions("_place").drop("_place")


class SqlSandbox:
    """Runs queries against a private snapshot of `tables`, which hold one user's visible rows.

    Each table is copied once, on first reference, so create a new sandbox after the crosswalk
    changes. With `reuse`, existing snapshots in `folder` are reused, so that folder must be
    specific to one user and one version of the data. The user must only be able to submit SQL
    text. The sandbox does not enforce resource limits.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        folder: str,
        *,
        reuse: bool = False,
    ):
        self._spark = spark
        self._session = _create_isolated_session(spark)
        self._folder, self._reuse = folder, reuse
        self._uncopied = dict(tables)
        for name, df in tables.items():
            self._session.createDataFrame([], df.schema).createTempView(
                quote_identifier(name)
            )
        # These features cannot be disabled by session config, so detect them in the query plan.
        global_temp_db = self._session.conf.get("spark.sql.globalTempDatabase")
        self._forbidden_steps = {
            "scripttransformation": "TRANSFORM, which runs a program,",
            f"view ({quote_identifier(global_temp_db)}.": "a global view",
        }

    def sql(self, query: str) -> DataFrame:
        """Run a query against the sandbox's tables, rejecting any other statement."""
        result_df, plan = self._analyse(query)
        if tables_to_copy := [
            name
            for name in self._uncopied
            if f"view ({quote_identifier(name).lower()}," in plan
        ]:
            self._copy(tables_to_copy)
            result_df, _ = self._analyse(query)
        return result_df

    def _analyse(self, query: str) -> tuple[DataFrame, str]:
        try:
            result_df = self._session.sql(as_subquery(query))
        except (PySparkException, Py4JJavaError) as error:
            raise StatementRejectedError(_first_line(error)) from None
        plan = result_df._jdf.queryExecution().analyzed().treeString().lower()
        for plan_marker, description in self._forbidden_steps.items():
            if plan_marker in plan:
                raise StatementRejectedError(
                    f"{description} is not available in a sandbox"
                )
        return result_df, plan

    def _copy(self, table_names: list[str]) -> None:
        """Materialize the visible rows and replace the empty placeholder views with them."""
        tables_to_write = {
            name: _repartition_by_content(self._uncopied[name])
            for name in table_names
            if not (self._reuse and is_complete(self._spark, f"{self._folder}/{name}"))
        }
        if tables_to_write:
            write_folders(self._folder, **tables_to_write)
        for name in table_names:
            reader = self._session.read.schema(self._uncopied.pop(name).schema)
            reader.parquet(f"{self._folder}/{name}").createOrReplaceTempView(
                quote_identifier(name)
            )


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
