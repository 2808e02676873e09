"""Monitor the request log for attempts to access hidden patients."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.concurrency import run_concurrently
from rowguard.functions.text import is_filled
from rowguard.functions.times import (
    epoch_micros,
    floor_div,
    interval,
    time_bucket_index,
    time_bucket_start,
)
from rowguard.operators.edits import is_exclusion_edit
from rowguard.operators.joins import lookup_join
from rowguard.operators.requests import REQUEST_KEY_MAPPING, with_hidden_flag
from rowguard.operators.rows import union_all
from rowguard.operators.timeline import with_trailing_count
from rowguard.streaming.job import MicroBatchJob, cached
from rowguard.streaming.sinks import DailyPartitionedEventLog, UpsertTable


class HiddenRequestCountsJob(MicroBatchJob):
    """Counts all requests, and those for patients hidden from the requester, per table and hour.

    Each micro-batch recomputes only the hours for which it contains requests.
    """

    _CELL = ("table_name", "hour_start")
    _LOGGED = "request_id bigint, table_name string, hour_start timestamp_ntz, is_hidden boolean"
    _COUNTS = "table_name string, hour_start timestamp_ntz, requests bigint, hidden_requests bigint"

    def __init__(self, requests: DataFrame, crosswalk: DataFrame, folder: str):
        hourly = requests.withColumn(
            "hour_start", time_bucket_start("requested_at", timedelta(hours=1))
        )
        columns = ("request_id", *self._CELL, "user_email", "patient_id")
        super().__init__(hourly.select(*columns), folder)
        self._crosswalk = crosswalk
        self._log = DailyPartitionedEventLog(
            self.spark, f"{folder}/log", self._LOGGED, "hour_start"
        )
        self._counts = UpsertTable(
            self.spark, f"{folder}/counts", self._COUNTS, self._CELL, order=["requests"]
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        logged_requests = self._log.around(
            batch, F.col("hour_start"), F.col("hour_start")
        )
        prior_requests = lookup_join(
            logged_requests,
            batch.select(*self._CELL).distinct(),
            self._CELL,
            "left_semi",
        )
        flagged_requests = with_hidden_flag(batch, self._crosswalk).select(
            *logged_requests.columns
        )
        with cached(flagged_requests) as new_requests:
            counts = self._count(prior_requests.unionByName(new_requests))
            run_concurrently(
                self.spark,
                partial(self._log.append, new_requests),
                partial(self._counts.upsert, batch_id, counts),
            )

    def _count(self, requests: DataFrame) -> DataFrame:
        return (
            requests.groupBy(*self._CELL, "request_id")
            .agg(F.bool_or("is_hidden").alias("is_hidden"))
            .groupBy(*self._CELL)
            .agg(
                F.count("*").alias("requests"),
                F.count_if("is_hidden").alias("hidden_requests"),
            )
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class RepeatedDenialAlertsJob(MicroBatchJob):
    """Alerts on each denial where the user has at least `threshold` denials within `lookback`.

    A late-arriving denial can increase the rolling counts of subsequent denials. Counts never
    decrease, so the table keeps the highest count for each request.
    """

    _DENIALS = "request_id bigint, user_email string, requested_at timestamp_ntz"

    def __init__(
        self,
        requests: DataFrame,
        crosswalk: DataFrame,
        folder: str,
        threshold: int = 3,
        lookback: timedelta = timedelta(minutes=10),
    ):
        columns = ("request_id", "user_email", "requested_at", "patient_id")
        super().__init__(
            requests.filter(is_filled("user_email")).select(*columns), folder
        )
        self._crosswalk = crosswalk
        self._threshold = threshold
        self._span = lookback
        self._log = DailyPartitionedEventLog(
            self.spark, f"{folder}/log", self._DENIALS, "requested_at"
        )
        self._alerts = UpsertTable(
            self.spark,
            f"{folder}/alerts",
            f"{self._DENIALS}, recent_denials bigint",
            keys=["request_id"],
            order=["recent_denials"],
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        denied_requests = with_hidden_flag(batch, self._crosswalk).filter("is_hidden")
        with cached(denied_requests.drop("patient_id", "is_hidden")) as new_denials:
            denials = self._logged_near(new_denials).unionByName(new_denials).distinct()
            denial_counts = with_trailing_count(
                denials, "recent_denials", ["user_email"], "requested_at", self._span
            )
            alerts = denial_counts.filter(F.col("recent_denials") >= self._threshold)
            run_concurrently(
                self.spark,
                partial(self._log.append, new_denials),
                partial(self._alerts.upsert, batch_id, alerts),
            )

    def _logged_near(self, new_denials: DataFrame) -> DataFrame:
        """Return logged denials that may share a window with a new denial for the same user."""
        requested_at = F.col("requested_at")
        lookback = interval(self._span)
        bucket = time_bucket_index(requested_at, self._span)
        nearby_buckets = new_denials.select(
            "user_email", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
        )
        logged_denials = self._log.around(
            new_denials, requested_at - lookback, requested_at + lookback
        )
        join_keys = {"user_email": "user_email", "slot": bucket}
        return lookup_join(
            logged_denials, nearby_buckets.distinct(), join_keys, "left_semi"
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class RequestsAfterExclusionJob(MicroBatchJob):
    """Joins each exclusion edit to the user's requests for that patient up to `max_elapsed` later.

    New requests are joined to all known edits and new edits to the logged requests, so matches are
    found regardless of arrival order.
    """

    _MATCHES = (
        "change_id bigint, request_id bigint, user_email string, patient_id string, "
        "seconds_after bigint"
    )

    def __init__(
        self,
        requests: DataFrame,
        changes: DataFrame,
        folder: str,
        max_elapsed: timedelta = timedelta(hours=24),
    ):
        valid_requests = requests.select(
            "request_id", "user_email", "patient_id", "requested_at"
        ).dropna()
        exclusions = changes.filter(is_exclusion_edit()).select(
            "change_id", "staff_email", "patient_id", "changed_at"
        )
        super().__init__(union_all([valid_requests, exclusions]), folder)
        self._span = max_elapsed
        self._ask_columns = valid_requests.columns
        self._bar_columns = exclusions.columns
        self._asks = DailyPartitionedEventLog(
            self.spark,
            f"{folder}/requests",
            valid_requests.schema.toDDL(),
            "requested_at",
        )
        self._bars = DailyPartitionedEventLog(
            self.spark, f"{folder}/edits", exclusions.schema.toDDL(), "changed_at"
        )
        self._matches = UpsertTable(
            self.spark,
            f"{folder}/matches",
            self._MATCHES,
            keys=["change_id", "request_id"],
            order=["seconds_after"],
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        requested_at = F.col("requested_at")
        excluded_at = F.col("changed_at")
        max_elapsed = interval(self._span)
        requests = batch.filter(requested_at.isNotNull()).select(*self._ask_columns)
        exclusions = batch.filter(excluded_at.isNotNull()).select(*self._bar_columns)
        known_exclusions = self._bars.around(
            requests, requested_at - max_elapsed, requested_at
        ).unionByName(exclusions)
        logged_requests = self._asks.around(
            exclusions, excluded_at, excluded_at + max_elapsed
        )
        matches = self._match(requests, known_exclusions).unionByName(
            self._match(logged_requests, exclusions)
        )
        run_concurrently(
            self.spark,
            partial(self._asks.append, requests),
            partial(self._bars.append, exclusions),
            partial(self._matches.upsert, batch_id, matches),
        )

    def _match(self, requests: DataFrame, exclusions: DataFrame) -> DataFrame:
        """Range-join requests to exclusions, comparing only rows in overlapping time buckets."""
        bucket_width = self._span / 8
        start = F.col("changed_at")
        end = F.col("changed_at") + interval(self._span)
        buckets = F.sequence(
            time_bucket_index(start, bucket_width), time_bucket_index(end, bucket_width)
        )
        exclusion_buckets = exclusions.distinct().withColumn("slot", F.explode(buckets))
        join_keys = {
            **REQUEST_KEY_MAPPING,
            "slot": time_bucket_index("requested_at", bucket_width),
        }
        elapsed_seconds = floor_div(
            epoch_micros("requested_at") - epoch_micros(start), 1_000_000
        )
        return (
            lookup_join(requests.distinct(), exclusion_buckets, join_keys, "inner")
            .filter(F.col("requested_at").between(start, end))
            .withColumn("seconds_after", elapsed_seconds)
            .select(
                "change_id", "request_id", "user_email", "patient_id", "seconds_after"
            )
        )

    def result(self) -> DataFrame:
        return self._matches.read()
