"""Risk scoring to prioritize requests for review, trained on privacy office review outcomes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.times import time_bucket_index
from rowguard.models.classifier import Classifier
from rowguard.operators.joins import lookup_join
from rowguard.operators.requests import deduplicate_requests, with_relation
from rowguard.operators.rows import count_by_key


def _with_context_features(requests: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Deduplicate requests and add the user's `relation` to the patient and `hourly_requests`."""
    columns = ("user_email", "patient_id", "requested_at", "channel", "review_outcome")
    deduplicated = deduplicate_requests(requests, *columns)
    deduplicated = deduplicated.withColumn(
        "hour", time_bucket_index("requested_at", timedelta(hours=1))
    )
    hourly_counts = count_by_key(
        deduplicated, ["user_email", "hour"], "hourly_requests"
    )
    return with_relation(
        lookup_join(deduplicated, hourly_counts, ["user_email", "hour"]), crosswalk
    )


def score_requests(
    requests: DataFrame, crosswalk: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on labelled requests before `cutoff_date` and compute `risk_score` from that date on."""
    features = {
        "relation": F.col("relation"),
        "channel": F.col("channel"),
        "relation_and_channel": F.concat_ws("/", "relation", "channel"),
        "hour_of_day": F.hour("requested_at"),
        "part_of_day": F.floor(F.hour("requested_at") / 4),
        "pace": F.floor(F.log2("hourly_requests")),
    }
    outcome = F.col("review_outcome")
    is_before_cutoff = F.col("requested_at") < F.lit(cutoff_date.isoformat()).cast(
        "timestamp_ntz"
    )
    history_df = _with_context_features(requests.filter(is_before_cutoff), crosswalk)
    training_df = history_df.filter(outcome.isin("proper", "improper"))
    classifier = Classifier.fit(training_df, features, outcome == "improper")
    predictions = classifier.score(
        _with_context_features(requests.filter(~is_before_cutoff), crosswalk),
        "risk_score",
    )
    return predictions.select("request_id", "review_outcome", "risk_score")
