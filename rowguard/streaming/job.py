"""Base classes for checkpointed streaming jobs with processing-time or available-now triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A job over `stream` that resumes from its checkpoint if recreated with the same `folder`."""

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data every `interval` until the returned query is stopped."""
        return self._checkpointed().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._checkpointed().trigger(availableNow=True).start().awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output as of the last completed micro-batch."""

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return a stream writer configured with the job's sink."""

    def _checkpointed(self) -> DataStreamWriter:
        return self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")


class MicroBatchJob(StreamJob):
    """A job that updates stored tables from each micro-batch."""

    def prepare(self) -> None:
        """Write the initial state, unless an earlier run already did."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as Spark may replay it after a restart."""

    def writer(self) -> DataStreamWriter:
        self.prepare()
        return self.stream.writeStream.foreachBatch(self.update)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist an expensive DataFrame for reuse within a micro-batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
