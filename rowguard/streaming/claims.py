"""Streaming jobs that process claims and claim files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowguard.concurrency import run_concurrently
from rowguard.functions.text import is_filled
from rowguard.operators.access import RowFilter, filter_by_user, visible_rows
from rowguard.operators.corrections import RECORD_ORDER, get_records_without_id
from rowguard.operators.edits import edits_to_states, get_initial_states
from rowguard.operators.rows import prepend_literal_columns, union_all
from rowguard.schemas import CLAIMS
from rowguard.sources.claim_files import parse_claim_records
from rowguard.streaming.exclusions import open_pair_state_table
from rowguard.streaming.job import MicroBatchJob, StreamJob, cached
from rowguard.streaming.sinks import AppendTable, UpsertTable


class VisibleClaimsJob(StreamJob):
    """Appends incoming claims visible to `user` under a static crosswalk to ``claims``.

    Spark's file sink tracks the files of committed micro-batches, which prevents duplicate output.
    """

    def __init__(self, claims: DataFrame, crosswalk: DataFrame, user: str, folder: str):
        super().__init__(visible_rows(claims, crosswalk, user), folder)
        self._output = f"{folder}/claims"

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option("path", self._output)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(self._output)


class LiveVisibleClaimsJob(MicroBatchJob):
    """Filters incoming claims for `user` against a changing crosswalk.

    Both streams are unioned into one query. Each micro-batch applies its edits before filtering its
    claims, so filtering always uses the latest known rules and a replay gives the same result.
    Claims are tagged with the `batch_id` that emitted them and are not retracted by later edits;
    use `ExtractMaintenanceJob` for that.
    """

    def __init__(
        self,
        claims: DataFrame,
        changes: DataFrame,
        crosswalk: DataFrame,
        user: str,
        folder: str,
    ):
        edits = edits_to_states(filter_by_user(changes, user))
        streams = [
            prepend_literal_columns(claims, is_edit=False),
            prepend_literal_columns(edits, is_edit=True),
        ]
        super().__init__(union_all(streams), folder)
        self._claim_columns = claims.columns
        self._edit_columns = edits.columns
        self._crosswalk = filter_by_user(crosswalk, user)
        self._states = open_pair_state_table(self.spark, f"{folder}/pairs")
        output_ddl = f"{claims.schema.toDDL()}, batch_id bigint"
        self._passed = AppendTable(self.spark, f"{folder}/claims", output_ddl)

    def prepare(self) -> None:
        self._states.start_with(get_initial_states(self._crosswalk))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._states.upsert(
            batch_id, batch.filter("is_edit").select(*self._edit_columns)
        )
        claims = batch.filter(~F.col("is_edit")).select(*self._claim_columns)
        visible_claims = RowFilter(self.hidden_in(batch_id)).visible(
            claims, "patient_id"
        )
        output_df = visible_claims.withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        self._passed.append(batch_id, output_df)

    def hidden_in(self, batch_id: int) -> DataFrame:
        """Return the `patient_id`s that were hidden when a micro-batch's claims were filtered."""
        return self._states.read(batch_id + 1).filter("is_hidden").select("patient_id")

    def result(self) -> DataFrame:
        return self._passed.read()


class ClaimUpsertJob(MicroBatchJob):
    """Upserts claims, keeping the latest version of each regardless of file arrival order.

    Records without a `claim_id` are quarantined in `unidentified`.
    """

    def __init__(self, files: DataFrame, folder: str):
        super().__init__(parse_claim_records(files), folder)
        ddl = self.stream.schema.toDDL()
        self._claims = UpsertTable(
            self.spark, f"{folder}/claims", ddl, ["claim_id"], RECORD_ORDER
        )
        self.unidentified = AppendTable(self.spark, f"{folder}/records_without_id", ddl)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as records:
            run_concurrently(
                self.spark,
                partial(
                    self._claims.upsert, batch_id, records.filter(is_filled("claim_id"))
                ),
                partial(
                    self.unidentified.append, batch_id, get_records_without_id(records)
                ),
            )

    def result(self) -> DataFrame:
        return self._claims.read().select(*CLAIMS.columns, "file_id")
