"""Versioned tables that support read-modify-write updates.

A Parquet folder cannot be overwritten while it is being read, and an interrupted overwrite loses
the old data. Each update is therefore written to a new version folder, and readers use the latest
complete version. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowguard.sources.folders import is_complete, list_folder, write_folder
from rowguard.sources.literals import no_rows


@dataclass(frozen=True)
class VersionedFolder:
    """A folder with one subfolder per version: ``v0``, ``v1`` and so on."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        return f"{self.folder}/v{version}"

    def numbers(self) -> list[int]:
        """Return all version numbers in ascending order, including incomplete versions."""
        names = list_folder(self.spark, self.folder)
        return sorted(
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        )

    def is_complete(self, version: int) -> bool:
        return is_complete(self.spark, self.path(version))

    def latest(self, up_to: float = float("inf")) -> int | None:
        """Return the latest complete version at or below `up_to`, or None if there is none."""
        candidates = (
            version for version in reversed(self.numbers()) if version <= up_to
        )
        return next(filter(self.is_complete, candidates), None)

    def latest_path(self) -> str | None:
        latest = self.latest()
        return None if latest is None else self.path(latest)

    def next_path(self) -> str:
        return self.path(max(self.numbers(), default=-1) + 1)


class VersionedTable:
    """A table that is replaced atomically and reads as empty until its first write."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._ddl = ddl

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def path(self) -> str | None:
        """Return the path of the current version, or None if no write has completed."""
        return self._versions.latest_path()

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        if folder := self.path():
            return self._spark.read.schema(self._ddl).parquet(folder)
        return no_rows(self._spark, self._ddl)

    def write(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new version and return it reloaded. `df` may be derived from `read()`."""
        return write_folder(df, self._versions.next_path())
