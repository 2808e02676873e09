"""Unsupervised anomaly detection for daily user access.

The baseline is the frequency of each hour, channel and user-patient relation across the whole
log. A user-day is anomalous if its requests have above-average surprisal under that baseline, or
if its request volume is unusually high.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import is_filled
from rowguard.operators.joins import lookup_join
from rowguard.operators.requests import deduplicate_requests, with_relation
from rowguard.operators.rows import count_by_key
from rowguard.sources.scratch import materialize

_USER_DAY_COLUMNS = ("user_email", "request_day")
_CATEGORICAL_FEATURES = ("hour", "channel", "relation")

# Smooth each daily mean with this many average requests, so one rare request is not an outlier.
_BASELINE_REQUESTS = 2


def _compute_excess_surprisal(feature_counts: DataFrame) -> DataFrame:
    """Compute the surprisal of each `value` minus the mean surprisal of its feature (`trait`)."""
    value_counts = feature_counts.groupBy("trait", "value").agg(F.sum("n").alias("n"))
    mean_log_counts = value_counts.groupBy("trait").agg(
        (F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("typical")
    )
    excess_surprisal = (F.col("typical") - F.log("n")).alias("excess")
    return lookup_join(value_counts, mean_log_counts, "trait").select(
        "trait", "value", excess_surprisal
    )


def _build_daily_features(requests: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute each user-day's request count, log count and mean excess surprisal per feature."""
    user_requests = requests.filter(is_filled("user_email"))
    deduplicated = deduplicate_requests(
        user_requests, "user_email", "patient_id", "requested_at", "channel"
    )
    features_df = with_relation(deduplicated, crosswalk).withColumns(
        {
            "request_day": F.col("requested_at").cast("date"),
            "hour": F.hour("requested_at").cast("string"),
            "channel": F.coalesce("channel", F.lit("")),
        }
    )
    grouped_counts = materialize(
        count_by_key(features_df, [*_USER_DAY_COLUMNS, *_CATEGORICAL_FEATURES], "n")
    )
    feature_counts = grouped_counts.unpivot(
        [*_USER_DAY_COLUMNS, "n"], list(_CATEGORICAL_FEATURES), "trait", "value"
    )
    # Materialize the lookup so the planner sees it is small and avoids shuffling the daily rows.
    surprisal_df = lookup_join(
        feature_counts,
        materialize(_compute_excess_surprisal(feature_counts)),
        ["trait", "value"],
    )
    feature = F.col("trait")
    weighted_surprisal = F.col("n") * F.col("excess")
    request_count = F.sum(F.when(feature == _CATEGORICAL_FEATURES[0], F.col("n")))
    smoothed_means = (
        (
            F.sum(F.when(feature == name, weighted_surprisal))
            / (request_count + _BASELINE_REQUESTS)
        ).alias(name)
        for name in _CATEGORICAL_FEATURES
    )
    return surprisal_df.groupBy(*_USER_DAY_COLUMNS).agg(
        request_count.alias("requests"),
        F.log(request_count).alias("volume"),
        *smoothed_means,
    )


def score_user_days(requests: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each user-day's `requests` count and `anomaly_score`, the sum of four z-scores."""
    feature_names = (*_CATEGORICAL_FEATURES, "volume")
    daily_features = materialize(_build_daily_features(requests, crosswalk))
    feature_stats = daily_features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_names)
    ).first()
    z_scores = (
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_names, feature_stats)
        if stddev is not None and stddev > 1e-9
    )
    return daily_features.select(
        *_USER_DAY_COLUMNS, "requests", sum(z_scores, F.lit(0.0)).alias("anomaly_score")
    )
