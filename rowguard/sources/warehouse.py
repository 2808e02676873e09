"""Read and write tables by name in a Spark catalog schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rowguard.concurrency import run_concurrently
from rowguard.errors import InvalidSettingError, InvalidInputError
from rowguard.functions.text import quote_identifier
from rowguard.sources.folders import (
    qualify_path,
    is_complete,
    write_success_marker,
    writer_with_success_marker,
    list_folder,
)
from rowguard.sources.versioned import VersionedFolder

SESSION_CATALOG = "spark_catalog"

_UNFILTERED_SUFFIX = "_unfiltered"


def require_name(name: str | None, label: str) -> str:
    """Return a catalog or schema name with surrounding whitespace stripped; raise if blank."""
    if name is None or not name.strip():
        raise InvalidSettingError(f"the {label} must not be blank")
    return name.strip()


class Warehouse:
    """Manages tables in ``catalog.schema``. The catalog must exist; a missing schema is created.

    Each table is stored in a folder of the same name under the schema's `location`. A session
    without a persistent metastore discovers tables from earlier runs there and re-registers them.

    A guarded table is exposed as a row-filtering view over the base table ``<name>_unfiltered``.
    Tables listed in `guarded` are never registered under the unsuffixed name. Methods take the
    unsuffixed name and always operate on the unfiltered data.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        schema: str,
        location: str | None = None,
        guarded: Iterable[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.catalog = require_name(catalog, "catalog")
        self.schema = self.stored_name(require_name(schema, "schema"))
        self.guarded = frozenset(map(self.stored_name, guarded))
        self._format = file_format
        self._namespace = (
            f"{quote_identifier(self.catalog)}.{quote_identifier(self.schema)}"
        )
        self.location = self._create_schema(location and qualify_path(spark, location))

    @staticmethod
    def stored_name(name: str) -> str:
        """Normalize a name to lowercase. Spark's catalog ignores case; tags and policies do not."""
        return name.lower()

    def qualified(self, name: str) -> str:
        """Return the fully qualified name of a table, view or function in this schema."""
        return f"{self._namespace}.{quote_identifier(name)}"

    def table_names(self) -> list[str]:
        """List the unsuffixed names of all tables, including those stored but not registered."""
        catalog_rows = self.spark.sql(f"SHOW TABLES IN {self._namespace}").collect()
        registered = (row.tableName for row in catalog_rows if not row.isTemporary)
        stored = filter(str.isidentifier, list_folder(self.spark, self.location))
        names = {
            name.removesuffix(_UNFILTERED_SUFFIX) for name in (*registered, *stored)
        }
        return sorted(
            name for name in names if self.has_table(name) and not self._is_view(name)
        )

    def is_guarded(self, name: str) -> bool:
        """Return whether the unsuffixed name is reserved for a row-filtering view."""
        is_listed = self.stored_name(name) in self.guarded
        return is_listed or self.spark.catalog.tableExists(
            self.qualified(name + _UNFILTERED_SUFFIX)
        )

    def has_table(self, name: str) -> bool:
        """Return whether the table exists, re-registering it if it is found only in storage."""
        if self._is_registered(name):
            return True
        folder = self._stored_folder(name)
        if folder is not None:
            self.attach(name, folder)
        return folder is not None

    def read(self, name: str) -> DataFrame:
        """Read a table's latest unfiltered data, including writes by other processes."""
        if not self.has_table(name):
            raise InvalidInputError(f"{self.catalog}.{self.schema} has no table {name}")
        if newer_path := self._unregistered_version(name):
            return self.spark.read.load(newer_path, self._format)
        self.spark.catalog.refreshTable(self._rows_of(name))
        return self.spark.table(self._rows_of(name))

    def attach(self, name: str, path: str) -> None:
        """Register existing files as the external table `name` without copying or changing them."""
        table = self._rows_of(name)
        location = qualify_path(self.spark, path)
        if self._is_registered(name):
            self._require_unmanaged(name)
            stored_df = self.spark.read.load(location, self._format)
            if stored_df.dtypes == self.spark.table(table).dtypes:
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION :path", args={"path": location}
                )
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, location, self._format)

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table's data and schema with `df`, which may be derived from that table.

        The catalog switches to the new version only once it is complete, and the old one is kept.
        Readers see either the old version or the new one in full, and a failure loses no data.
        """
        self.overwrite_all({name: df})

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently, and commit them in order only if all writes succeed."""
        for name in filter(self._is_registered, tables):
            self._require_unmanaged(name)
        folders = {name: self._versions(name).next_path() for name in tables}
        writers = {
            name: writer_with_success_marker(df, marks=False)
            for name, df in tables.items()
        }
        run_concurrently(
            self.spark,
            *(partial(writers[n].save, folders[n], self._format) for n in tables),
        )
        for name, folder in folders.items():
            write_success_marker(self.spark, folder)
            self.attach(name, folder)

    def copy(self, source: str, target: str) -> None:
        """Create or replace `target` as a snapshot unaffected by later changes to `source`."""
        if self.stored_name(source) == self.stored_name(target):
            raise InvalidSettingError(
                f"{target} is the input of the copy that would replace it"
            )
        self.overwrite(target, self.read(source))

    def set_view(self, name: str, query: str) -> None:
        """Create a view, or alter it in place so that it stays available to readers."""
        command = (
            "ALTER"
            if self.spark.catalog.tableExists(self.qualified(name))
            else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")

    def set_guard(self, name: str, clauses: str) -> None:
        """Expose a table as a view filtered by JOIN/WHERE `clauses` on the alias ``guarded``."""
        if not self.is_guarded(name):
            base_table = f"{quote_identifier(self.schema)}.{quote_identifier(name + _UNFILTERED_SUFFIX)}"
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RENAME TO {base_table}")
        self.set_view(
            name, f"SELECT guarded.* FROM {self._rows_of(name)} AS guarded {clauses}"
        )

    def _rows_of(self, name: str) -> str:
        return self.qualified(
            name + _UNFILTERED_SUFFIX if self.is_guarded(name) else name
        )

    def _is_view(self, name: str) -> bool:
        return self._details(name)["Type"] == "VIEW"

    def _unregistered_version(self, name: str) -> str | None:
        """Return the latest version's path if the catalog points to an older one, else None.

        A table attached to files outside its own folder is never considered stale.
        """
        versions = self._versions(name)
        if (latest := versions.latest_path()) is None:
            return None
        location = qualify_path(self.spark, self._details(name)["Location"])
        path_variants = {location, unquote(location)}
        in_table_folder = any(
            f"{path}/".startswith(f"{versions.folder}/") for path in path_variants
        )
        return latest if in_table_folder and latest not in path_variants else None

    def _require_unmanaged(self, name: str) -> None:
        """Spark deletes the files of a managed table together with its name."""
        if self._details(name)["Type"] == "MANAGED":
            raise InvalidSettingError(
                f"{self.schema}.{name} is a managed table; drop it first"
            )

    def _details(self, name: str) -> dict[str, str]:
        metadata_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self._rows_of(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def _is_registered(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._rows_of(name))

    def _create_schema(self, requested_path: str | None) -> str:
        create_sql = f"CREATE SCHEMA IF NOT EXISTS {self._namespace}"
        try:
            self.spark.sql(
                f"{create_sql} LOCATION :folder" if requested_path else create_sql,
                {"folder": requested_path},
            )
        except AnalysisException as error:
            if error.getCondition() != "REQUIRES_SINGLE_PART_NAMESPACE":
                raise
            raise InvalidSettingError(f"there is no catalog {self.catalog}") from None
        metadata = dict(self.spark.sql(f"DESCRIBE SCHEMA {self._namespace}").collect())
        location = qualify_path(self.spark, unquote(metadata["Location"]))
        if requested_path and requested_path != location:
            raise InvalidSettingError(
                f"the schema {self.schema} already lies in {location}"
            )
        return location

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.location}/{self.stored_name(name)}")

    def _stored_folder(self, name: str) -> str | None:
        versions = self._versions(name)
        unversioned_path = (
            versions.folder if is_complete(self.spark, versions.folder) else None
        )
        return versions.latest_path() or unversioned_path
