"""Claim denial prediction using features available at filing time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.text import normalize_text
from rowguard.functions.values import as_amount, as_date
from rowguard.models.classifier import Classifier

DECIDED_STATUSES = ("paid", "adjusted", "denied")


def score_denials(claims: DataFrame, training_year: int) -> DataFrame:
    """Train on one year's decided claims and compute a `denial_score` for the next year's.

    Pass only the claims a user may see, so the model cannot leak information about the rest. The
    paid amount is not used as a feature, to avoid target leakage. Training rows are deduplicated.
    """
    features = {
        "payer": normalize_text("payer"),
        "procedure": normalize_text("procedure_code"),
        "diagnosis_chapter": F.regexp_extract(
            normalize_text("diagnosis_code"), "^[a-z]", 0
        ),
        "billed_magnitude": F.floor(F.log1p(F.abs(as_amount("billed_amount")))),
    }
    service_year = F.year(as_date("service_date"))
    decided_claims = claims.filter(F.col("claim_status").isin(*DECIDED_STATUSES))
    decided_claims = decided_claims.withColumn(
        "is_denied", F.col("claim_status") == "denied"
    )
    training_df = (
        decided_claims.filter(service_year == training_year)
        .drop("paid_amount")
        .distinct()
    )
    classifier = Classifier.fit(training_df, features, F.col("is_denied"))
    predictions = classifier.score(
        decided_claims.filter(service_year == training_year + 1), "denial_score"
    )
    return predictions.select("claim_id", "patient_id", "is_denied", "denial_score")
