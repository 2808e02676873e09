"""Streaming jobs that consume the crosswalk change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowguard.operators.access import PAIR_COLUMNS
from rowguard.operators.edits import (
    EDIT_ORDER,
    PAIR_STATE_DDL,
    edits_to_states,
    get_initial_states,
)
from rowguard.streaming.job import MicroBatchJob
from rowguard.streaming.sinks import UpsertTable


def open_pair_state_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the table that stores the latest edit for each user-patient pair.

    Deletes are kept as tombstones, so a late-arriving older edit cannot undo them.
    """
    return UpsertTable(spark, folder, PAIR_STATE_DDL, PAIR_COLUMNS, EDIT_ORDER)


class CurrentExclusionsJob(MicroBatchJob):
    """Maintains the current exclusions for all users, initialized from `crosswalk`."""

    def __init__(self, changes: DataFrame, crosswalk: DataFrame, folder: str):
        super().__init__(edits_to_states(changes), folder)
        self._crosswalk = crosswalk
        self._states = open_pair_state_table(self.spark, f"{folder}/pairs")

    def prepare(self) -> None:
        self._states.start_with(get_initial_states(self._crosswalk))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._states.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        """Return each hidden pair with its latest `change_id`, which is null if never edited."""
        return (
            self._states.read().filter("is_hidden").select(*PAIR_COLUMNS, "change_id")
        )
