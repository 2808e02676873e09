"""Incrementally update users' materialized extracts as crosswalk edits arrive."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.operators.access import RowFilter, filter_by_user
from rowguard.operators.edits import edits_to_states, get_initial_states
from rowguard.operators.joins import estimate_size_bytes
from rowguard.operators.rows import count_by_key
from rowguard.sources.folders import is_complete, list_folder, write_folder
from rowguard.sources.literals import create_literal_df
from rowguard.sources.versioned import VersionedTable
from rowguard.streaming.exclusions import open_pair_state_table
from rowguard.streaming.job import MicroBatchJob

# Target about one file per bucket, so a change in a patient's visibility rewrites only that much.
_BUCKET_BYTES = 2**27
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 2**20

_BUCKET_PREFIX = "bucket_of_"


class BucketedClaims:
    """An unfiltered claims snapshot, hash-partitioned by patient and reusable across user extracts.

    It is written to `folder` once, with `buckets` buckets or a count based on its estimated size.
    An existing snapshot is reused regardless of later arguments, so newer claims need a new folder.
    """

    def __init__(self, claims: DataFrame, folder: str, buckets: int | None = None):
        self.folder = folder
        self._spark = claims.sparkSession
        snapshot_exists = is_complete(self._spark, folder)
        if snapshot_exists and (names := self.bucket_names()):
            buckets = int(min(names).partition("=")[0].removeprefix(_BUCKET_PREFIX))
        estimated_buckets = (
            2 ** (estimate_size_bytes(claims) // _BUCKET_BYTES).bit_length()
        )
        self._buckets = buckets or min(
            max(estimated_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS
        )
        self.bucket_column = f"{_BUCKET_PREFIX}{self._buckets}"
        bucketed = claims.withColumn(self.bucket_column, self._bucket_of_patient())
        self._schema = bucketed.schema
        if not snapshot_exists:
            write_folder(
                bucketed.hint("rebalance", self.bucket_column),
                folder,
                [self.bucket_column],
            )

    def bucket_names(self) -> set[str]:
        """Return the partition folder names of the non-empty buckets."""
        names = list_folder(self._spark, self.folder)
        return {name for name in names if name.startswith(_BUCKET_PREFIX)}

    def buckets_of(self, df: DataFrame) -> set[str]:
        """Return the partition folder names that the patients in `df` hash to."""
        bucket_ids = df.select(self._bucket_of_patient()).distinct().collect()
        return {f"{self.bucket_column}={bucket_id}" for (bucket_id,) in bucket_ids}

    def read(
        self, buckets: Collection[str] = ("",), folder: str | None = None
    ) -> DataFrame:
        """Read all or selected buckets from the snapshot, or from a `folder` with the same layout."""
        folder = folder or self.folder
        reader = self._spark.read.schema(self._schema).option("basePath", folder)
        return reader.parquet(*(f"{folder}/{name}" for name in buckets))

    def _bucket_of_patient(self) -> Column:
        return F.pmod(F.xxhash64("patient_id"), F.lit(self._buckets))


class ExtractMaintenanceJob(MicroBatchJob):
    """Keeps the ``extract`` folder in sync with the `claims` visible to `user` as edits arrive.

    Hidden rows are physically absent from the extract, so it is safe to share; the rest of the
    job's folder must not be shared. A micro-batch rewrites only the buckets containing claims for
    patients whose visibility changed. A full rebuild is needed only for a different claims
    snapshot.
    """

    def __init__(
        self,
        changes: DataFrame,
        crosswalk: DataFrame,
        claims: BucketedClaims,
        user: str,
        folder: str,
    ):
        super().__init__(edits_to_states(filter_by_user(changes, user)), folder)
        self._claims = claims
        self._bucket = claims.bucket_column
        self._crosswalk = filter_by_user(crosswalk, user)
        self._extract = f"{folder}/extract"
        self._states = open_pair_state_table(self.spark, f"{folder}/pairs")
        self._made_from = VersionedTable(
            self.spark, f"{folder}/made_from", "snapshot string"
        )

    def prepare(self) -> None:
        self._states.start_with(get_initial_states(self._crosswalk))
        is_current = self._made_from.read().first() == (self._claims.folder,)
        if not (is_current and is_complete(self.spark, self._extract)):
            visible_claims = self._without(self._hidden(), self._claims.read())
            write_folder(visible_claims, self._extract, [self._bucket])
            lineage_rows = [{"snapshot": self._claims.folder}]
            self._made_from.write(
                create_literal_df(self.spark, lineage_rows, "snapshot string")
            )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._states.upsert(batch_id, batch)
        claims = self._claims
        hidden_before = self._hidden(batch_id)
        hidden_after = self._hidden(batch_id + 1)
        changed_patients = count_by_key(
            hidden_before.union(hidden_after), "patient_id", "n"
        ).filter(F.col("n") == 1)
        if not (
            candidate_buckets := claims.buckets_of(changed_patients)
            & claims.bucket_names()
        ):
            return
        affected_claims = RowFilter(changed_patients).matching(
            claims.read(candidate_buckets), "patient_id"
        )
        if not (affected_buckets := claims.buckets_of(affected_claims)):
            return
        visible_claims = self._without(hidden_after, claims.read(affected_buckets))
        writer = visible_claims.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self._bucket).parquet(self._extract)
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        for empty_bucket in affected_buckets - claims.buckets_of(visible_claims):
            write_folder(
                visible_claims.drop(self._bucket).limit(0),
                f"{self._extract}/{empty_bucket}",
            )

    def result(self) -> DataFrame:
        return self._claims.read(folder=self._extract).drop(self._bucket)

    def _hidden(self, before_batch: float = float("inf")) -> DataFrame:
        return self._states.read(before_batch).filter("is_hidden").select("patient_id")

    def _without(self, hidden_patients: DataFrame, claims: DataFrame) -> DataFrame:
        """Return the visible claims, rebalanced by bucket if the filter required a shuffle."""
        row_filter = RowFilter(hidden_patients)
        visible_claims = row_filter.visible(claims, "patient_id")
        return (
            visible_claims
            if row_filter.is_broadcast
            else visible_claims.hint("rebalance", self._bucket)
        )
