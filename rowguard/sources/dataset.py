"""A folder of Parquet tables, each a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.errors import InvalidInputError
from rowguard.functions.text import quote_identifier
from rowguard.schemas import Table
from rowguard.sources.folders import exists


@dataclass(frozen=True)
class Dataset:
    """The tables in `folder`, referenced in tags and policies as ``<schema>.<table>``."""

    spark: SparkSession
    folder: str
    schema: str = "clinic"

    def __getitem__(self, table: Table) -> DataFrame:
        return self.read(table.name)

    @staticmethod
    def stored_name(name: str) -> str:
        """Return the canonical table name, which matches its file name and is left unchanged."""
        return name

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def sql_name(self, name: str) -> str:
        """Return the SQL identifier for querying a table's files directly."""
        self._require(name)
        return f"parquet.{quote_identifier(self.path(name))}"

    def read(self, name: str) -> DataFrame:
        """Read a full table without row filtering."""
        self._require(name)
        return self.spark.read.parquet(self.path(name))

    def stream(self, table: Table, bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Stream a table's files as they arrive, regardless of age, using its storage schema."""
        self._require(table.name)
        # By default Spark silently skips a file that is a week older than the newest it has seen.
        reader = self.spark.readStream.schema(table.ddl).option("maxFileAge", "365000d")
        # The braces make the path a glob, which can match either a single file or a folder.
        pattern = f"{self.folder}/{{{table.name}.parquet}}"
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)

    def version(self, *tables: Table) -> str:
        """Return a fingerprint of the tables' file paths, sizes and modification times."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self.path(table.name) for table in tables])
        metadata_hash = F.xxhash64("path", "length", "modificationTime")
        return files.agg(F.hex(F.zeroifnull(F.bit_xor(metadata_hash)))).first()[0]

    def _require(self, name: str) -> None:
        if not exists(self.spark, self.path(name)):
            raise InvalidInputError(f"{self.path(name)} does not exist")
