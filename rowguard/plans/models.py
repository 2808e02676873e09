"""Scores and recommendations from machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowguard.models.anomalies import score_user_days
from rowguard.models.denials import score_denials
from rowguard.models.improper_access import score_requests
from rowguard.models.link_suggestions import suggest_links
from rowguard.operators.access import PAIR_COLUMNS, visible_rows
from rowguard.operators.joins import add_match_flag
from rowguard.plans.defaults import DEFAULT_READER
from rowguard.schemas import ACCESS_REQUESTS, CLAIMS, CROSSWALK
from rowguard.sources.dataset import Dataset


def protected_denial_model(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_READER,
    training_year: int = 2023,
) -> DataFrame:
    """Train a denial model on one year of a user's visible claims and score the following year."""
    dataset = Dataset(spark, data_dir)
    return score_denials(
        visible_rows(dataset[CLAIMS], dataset[CROSSWALK], user), training_year
    )


def improper_access_model(
    spark: SparkSession, data_dir: str, *, first_scored_day: str = "2024-12-01"
) -> DataFrame:
    """Train on earlier privacy office labels and score requests from `first_scored_day` onwards."""
    dataset = Dataset(spark, data_dir)
    cutoff_date = date.fromisoformat(first_scored_day)
    return score_requests(dataset[ACCESS_REQUESTS], dataset[CROSSWALK], cutoff_date)


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an access anomaly score for each user and day."""
    dataset = Dataset(spark, data_dir)
    return score_user_days(dataset[ACCESS_REQUESTS], dataset[CROSSWALK])


def missing_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five likely missing links per user, flagging patients the user has requested."""
    dataset = Dataset(spark, data_dir)
    requested_pairs = (
        dataset[ACCESS_REQUESTS]
        .select("user_email", "patient_id")
        .distinct()
        .toDF(*PAIR_COLUMNS)
    )
    return add_match_flag(
        suggest_links(dataset[CROSSWALK]),
        requested_pairs,
        PAIR_COLUMNS,
        "was_requested",
    )
