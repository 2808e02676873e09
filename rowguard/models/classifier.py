"""Logistic regression over categorical features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.operators.rows import count_by_key
from rowguard.sources.scratch import materialize

_NUM_HASHED_FEATURES = 2**14

# Precision of the Gaussian (L2) prior on each weight. Shrinks rare categories toward the mean.
_PRIOR_PRECISION = 3.0


def _categorical_columns(features: Mapping[str, Column]) -> dict[str, Column]:
    return {f"_{name}": value.cast("string") for name, value in features.items()}


def _hash_features(df: DataFrame, input_columns: list[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=input_columns, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(df)


@dataclass(frozen=True)
class Classifier:
    """Binary classifier with scores from 0 to 1. Missing and unseen categories have no effect."""

    features: Mapping[str, Column]
    model: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(
        cls, training_df: DataFrame, features: Mapping[str, Column], label: Column
    ) -> Classifier:
        """Fit a model for the boolean `label`, falling back to the base rate if a class is absent.

        Identical examples are first aggregated into one weighted row, so the full table is scanned
        once rather than on every iteration.
        """
        feature_columns = _categorical_columns(features)
        labelled_df = training_df.withColumns(
            {**feature_columns, "label": label.cast("double")}
        )
        weighted_df = materialize(
            count_by_key(labelled_df, [*feature_columns, "label"], "weight")
        )
        sums = weighted_df.agg(
            F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
        ).first()
        total, positives = (value or 0 for value in sums)
        model = None
        if 0 < positives < total:
            estimator = LogisticRegression(
                weightCol="weight",
                regParam=_PRIOR_PRECISION / total,
                standardization=False,
                tol=1e-4,
            )
            model = estimator.fit(_hash_features(weighted_df, list(feature_columns)))
        return cls(features, model, (positives + 1) / (total + 2))

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add `output_column` with the positive-class probability, which is never null."""
        if self.model is None:
            return df.withColumn(output_column, F.lit(self.base_rate))
        feature_columns = _categorical_columns(self.features)
        predictions = self.model.transform(
            _hash_features(df.withColumns(feature_columns), list(feature_columns))
        )
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias(output_column)
        )
