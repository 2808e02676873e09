"""Incrementally sessionize each user's requests."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.concurrency import run_concurrently
from rowguard.functions.text import is_filled
from rowguard.functions.times import interval, time_bucket_index
from rowguard.operators.joins import can_broadcast, lookup_join
from rowguard.operators.rows import prepend_literal_columns, union_all
from rowguard.streaming.job import MicroBatchJob
from rowguard.streaming.sinks import DailyPartitionedEventLog, UpsertTable

_SESSION_COLUMNS = ("user_email", "first_at", "last_at")
_SESSIONS_DDL = (
    "user_email string, first_at timestamp_ntz, last_at timestamp_ntz, "
    "requests bigint, patients bigint, is_absorbed boolean"
)


class UserSessionsJob(MicroBatchJob):
    """Maintains one row per session; inactivity longer than `gap` starts a new session.

    A user's requests in one time bucket of width `gap` always share a session, so sessions are
    built by merging buckets, which avoids sorting a high-volume user's requests in a single task.
    A micro-batch recomputes only the sessions that it extends or merges. If a session's start moves
    earlier, its old row is soft-deleted with `is_absorbed`.
    """

    def __init__(
        self, requests: DataFrame, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        columns = ("request_id", "user_email", "patient_id", "requested_at")
        super().__init__(
            requests.filter(is_filled("user_email")).select(*columns), folder
        )
        self._gap = gap
        log_ddl = self.stream.schema.toDDL()
        self._log = DailyPartitionedEventLog(
            self.spark, f"{folder}/log", log_ddl, "requested_at"
        )
        self._sessions = UpsertTable(
            self.spark,
            f"{folder}/sessions",
            _SESSIONS_DDL,
            keys=["user_email", "first_at"],
            order=["is_absorbed", "requests"],
            clustered_by="last_at",
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        segments = self._chain(
            self._new_pieces(batch), self._sessions_near(batch, batch_id)
        )
        affected_sessions = (
            segments.groupBy("user_email", F.col("session_start").alias("first_at"))
            .agg(F.max("last_at").alias("last_at"), F.bool_or("is_new").alias("is_new"))
            .filter("is_new")
            .select(*_SESSION_COLUMNS)
        )
        superseded_sessions = segments.filter(
            ~F.col("is_new") & (F.col("first_at") != F.col("session_start"))
        )
        updates = union_all(
            [
                prepend_literal_columns(
                    self._recount(affected_sessions, batch), is_absorbed=False
                ),
                prepend_literal_columns(
                    superseded_sessions.select(*_SESSION_COLUMNS), is_absorbed=True
                ),
            ]
        )
        run_concurrently(
            self.spark,
            partial(self._log.append, batch),
            partial(self._sessions.upsert, batch_id, updates),
        )

    def result(self) -> DataFrame:
        return self._sessions.read().filter(~F.col("is_absorbed")).drop("is_absorbed")

    def _new_pieces(self, batch: DataFrame) -> DataFrame:
        by_bucket = batch.groupBy(
            "user_email", time_bucket_index("requested_at", self._gap)
        )
        bounds = (
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        return by_bucket.agg(*bounds).select(*_SESSION_COLUMNS)

    def _sessions_near(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return stored sessions that had not timed out by their user's earliest new request."""
        cutoff = F.min("requested_at") - interval(self._gap)
        user_cutoffs = batch.groupBy("user_email").agg(cutoff.alias("horizon"))

        def filter_by_cutoff(sessions: DataFrame) -> DataFrame:
            recent_sessions = sessions.filter(
                F.col("last_at") >= batch.agg(cutoff).scalar()
            )
            user_sessions = lookup_join(
                recent_sessions, user_cutoffs, "user_email", "inner"
            )
            return user_sessions.filter(F.col("last_at") >= F.col("horizon")).drop(
                "horizon"
            )

        return (
            self._sessions.read(batch_id, filter_by_cutoff)
            .filter(~F.col("is_absorbed"))
            .select(*_SESSION_COLUMNS)
        )

    def _chain(self, new_segments: DataFrame, stored_sessions: DataFrame) -> DataFrame:
        """Union new segments with stored sessions and assign each its merged `session_start`."""
        segments = prepend_literal_columns(new_segments, is_new=True).unionByName(
            prepend_literal_columns(stored_sessions, is_new=False)
        )
        user_window = Window.partitionBy("user_email").orderBy("first_at", "is_new")
        previous_end = F.max("last_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.col("first_at") <= previous_end + interval(self._gap)
        with_starts = segments.withColumn(
            "start", F.when(is_within_gap, None).otherwise(F.col("first_at"))
        )
        return with_starts.withColumn("session_start", F.max("start").over(user_window))

    def _recount(self, sessions: DataFrame, batch: DataFrame) -> DataFrame:
        logged_requests = self._log.around(
            sessions, F.col("first_at"), F.col("last_at")
        )
        if can_broadcast(active_users := batch.select("user_email").distinct()):
            logged_requests = lookup_join(
                logged_requests, active_users, "user_email", "left_semi"
            )
        buckets = F.sequence(
            time_bucket_index("first_at", self._gap),
            time_bucket_index("last_at", self._gap),
        )
        session_buckets = sessions.withColumn("slot", F.explode(buckets))
        requests = logged_requests.unionByName(batch).distinct()
        bucketed_requests = requests.withColumn(
            "slot", time_bucket_index("requested_at", self._gap)
        )
        return (
            lookup_join(
                bucketed_requests, session_buckets, ["user_email", "slot"], "inner"
            )
            .groupBy(*_SESSION_COLUMNS)
            .agg(
                F.count("*").alias("requests"),
                F.count_distinct("patient_id").alias("patients"),
            )
        )
