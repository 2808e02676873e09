"""Parquet sinks for ``foreachBatch`` that tolerate micro-batch replays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators.rows import get_latest_per_key
from rowguard.sources.folders import list_folder, write_folder
from rowguard.sources.literals import no_rows
from rowguard.sources.versioned import VersionedFolder


def _read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], ddl: str
) -> DataFrame:
    return spark.read.schema(ddl).parquet(*folders) if folders else no_rows(spark, ddl)


class AppendTable:
    """An append-only table that writes each micro-batch once, to its own folder."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str):
        self._spark, self._ddl = spark, ddl
        self._batches = VersionedFolder(spark, folder)

    def append(self, batch_id: int, df: DataFrame) -> None:
        if not self._batches.is_complete(batch_id):
            write_folder(df, self._batches.path(batch_id))

    def read(self) -> DataFrame:
        committed_ids = filter(self._batches.is_complete, self._batches.numbers())
        return _read_parquet_folders(
            self._spark, list(map(self._batches.path, committed_ids)), self._ddl
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the latest row per key, ranked by the `order` columns.

    Each micro-batch writes a delta, and reads merge the deltas into the latest snapshot. After
    `deltas_per_snapshot` deltas, the table is compacted into a new snapshot to keep reads fast.
    That snapshot is range-partitioned by `clustered_by`, so filters on that column skip most files.
    """

    spark: SparkSession
    folder: str
    ddl: str
    keys: Sequence[str]
    order: Sequence[str]
    clustered_by: str | None = None
    deltas_per_snapshot: int = 100

    def start_with(self, df: DataFrame) -> None:
        """Write the initial snapshot, which precedes all micro-batches."""
        self.upsert(-1, df)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a micro-batch's rows; table version n is the state after n micro-batches."""
        version = batch_id + 1
        if self._snapshots.is_complete(version) or self._deltas.is_complete(version):
            return
        prior_folders = self._folders(batch_id)
        if len(prior_folders) <= self.deltas_per_snapshot:
            target = self._deltas if prior_folders else self._snapshots
            write_folder(self._merged(df), target.path(version))
            return
        snapshot = self._merged(
            _read_parquet_folders(self.spark, prior_folders, self.ddl).unionByName(df)
        )
        if self.clustered_by:
            snapshot = snapshot.repartitionByRange(self.clustered_by, *self.keys)
        write_folder(snapshot, self._snapshots.path(version))

    def read(
        self,
        before_batch: float = float("inf"),
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table as of the start of micro-batch `before_batch`, or the latest by default.

        `key_filter` is applied before versions are merged, so only the selected keys are shuffled.
        """
        folders = self._folders(before_batch)
        if not folders:
            return no_rows(self.spark, self.ddl)
        df = key_filter(_read_parquet_folders(self.spark, folders, self.ddl))
        return self._merged(df) if len(folders) > 1 else df

    @property
    def _snapshots(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/snapshots")

    @property
    def _deltas(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/deltas")

    def _merged(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, self.order)

    def _folders(self, version: float) -> list[str]:
        base_version = self._snapshots.latest(up_to=version)
        if base_version is None:
            return []
        delta_versions = (
            n for n in self._deltas.numbers() if base_version < n <= version
        )
        delta_paths = map(
            self._deltas.path, filter(self._deltas.is_complete, delta_versions)
        )
        return [self._snapshots.path(base_version), *delta_paths]


class DailyPartitionedEventLog:
    """An event log partitioned by the date of `time_column`.

    Writes are at-least-once: a replayed micro-batch appends its events again. This is safe because
    readers already deduplicate redelivered events.
    """

    def __init__(self, spark: SparkSession, folder: str, ddl: str, time_column: str):
        self._spark = spark
        self._folder = folder
        self._ddl = ddl
        self._time = time_column

    def append(self, events: DataFrame) -> None:
        with_day = events.distinct().withColumn("day", F.col(self._time).cast("date"))
        with_day.hint("rebalance", "day").write.mode("append").partitionBy(
            "day"
        ).parquet(self._folder)

    def around(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Read the daily partitions that overlap the range [`start`, `end`] of any row in `df`."""
        day_column = F.explode(F.sequence(start.cast("date"), end.cast("date"))).alias(
            "day"
        )
        partitions = set(list_folder(self._spark, self._folder))
        days = df.select(day_column).distinct().collect() if partitions else []
        matching_partitions = partitions.intersection(f"day={row.day}" for row in days)
        return _read_parquet_folders(
            self._spark,
            [f"{self._folder}/{name}" for name in sorted(matching_partitions)],
            self._ddl,
        )
