"""Compression-based text quality classifier.

One zstandard dictionary is trained on good examples and one on bad examples. Each text is
compressed with both, in short blocks, because in a long text back-references to earlier content
would outweigh the dictionary. Logistic regression maps the normalised difference in compressed
size to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.llm.arrays import as_bytes, map_slices

THRESHOLD = 0.7

_BLOCK_BYTES = 1024
_DICTIONARY_BYTES = 2**15
_COMPRESSION_LEVEL = 3
_FOLDS = 4

# Short segments fill a dictionary with typical fragments instead of a few boilerplate lines.
_TRAINING_PARAMS = {"k": 32, "d": 6, "level": _COMPRESSION_LEVEL}

# Smoothing term added to every denominator, so that very short texts give only a weak signal.
_PRIOR_BYTES = 100

Blocks = Sequence[bytes]


def _blocks(text: bytes, max_blocks: float = math.inf) -> list[bytes]:
    """Split a text into nearly equal blocks, sampling evenly if there are over `max_blocks`."""
    count = math.ceil(len(text) / _BLOCK_BYTES)
    indices = range(0, count, max(1, math.ceil(count / max_blocks)))
    return [
        text[i * len(text) // count : (i + 1) * len(text) // count] for i in indices
    ]


def _train_dictionaries(
    texts: Sequence[Blocks], labels: Sequence[int]
) -> tuple[bytes, ...]:
    """Train one dictionary per class (bad, good), using the same size limit for both."""
    class_blocks = [
        [
            block
            for blocks, label in zip(texts, labels)
            if label == target
            for block in blocks
        ]
        for target in (0, 1)
    ]
    dict_size = min(
        _DICTIONARY_BYTES, *(sum(map(len, blocks)) // 4 for blocks in class_blocks)
    )
    try:
        return tuple(
            zstandard.train_dictionary(
                max(dict_size, 1024), blocks, **_TRAINING_PARAMS
            ).as_bytes()
            for blocks in class_blocks
        )
    except zstandard.ZstdError:
        # Not enough training data: fall back to using the raw examples as the dictionary.
        return tuple(
            b" " + b" ".join(blocks)[:_DICTIONARY_BYTES] for blocks in class_blocks
        )


def _extract_features(
    dictionaries: Sequence[bytes], texts: Sequence[Blocks]
) -> np.ndarray:
    """Return one feature row per text.

    The features are an intercept, the bytes saved by the good dictionary over the bad one (per raw
    byte and per compressed byte), and the smoothed inverse length.
    """
    sizes = []
    for dictionary in dictionaries:
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        sizes.append(
            [sum(len(compressor.compress(block)) for block in text) for text in texts]
        )
    bad_size, good_size = np.array(sizes, dtype=np.float64)
    raw_size = np.array([sum(map(len, text)) for text in texts]) + _PRIOR_BYTES
    savings = bad_size - good_size
    compressed_size = bad_size + good_size + _PRIOR_BYTES
    return np.column_stack(
        [
            np.ones(len(texts)),
            savings / raw_size,
            savings / compressed_size,
            _PRIOR_BYTES / raw_size,
        ]
    )


def _logistic(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features * weights).sum(axis=1) / 2)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression using Newton's method.

    L2 regularisation keeps the weights finite on separable data.
    """
    scale = np.sqrt((features**2).mean(axis=0)) + 1e-9
    scaled = features / scale
    weights = np.zeros(len(scale))
    penalty = 0.1
    for _ in range(50):
        probs = _logistic(scaled, weights)
        hessian = (scaled.T * probs * (1 - probs)) @ scaled + penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, scaled.T @ (probs - labels) + penalty * weights
        )
    return tuple((weights / scale).tolist())


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, texts_per_label: int, blocks_per_text: int
) -> list[tuple[int, list[bytes]]]:
    quality = F.col("quality").cast("int")
    label = F.when(F.min(quality) == F.max(quality), F.min(quality)).alias("label")
    doc_labels = labels.filter(quality.isin(0, 1)).groupBy("doc_id").agg(label)
    matched = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    bad, good = (
        matched.filter(F.col("label") == target)
        .orderBy(F.xxhash64("doc_id"))
        .limit(texts_per_label)
        for target in (0, 1)
    )

    def split_into_blocks(texts: pa.Array) -> pa.Array:
        blocks = [_blocks(text, blocks_per_text) for text in as_bytes(texts)]
        return pa.array(blocks, pa.list_(pa.binary()))

    blocks = F.arrow_udf(
        lambda texts: map_slices(texts, split_into_blocks), "array<binary>"
    )("text")
    sampled = docs.select("doc_id", "text").join(F.broadcast(bad.union(good)), "doc_id")
    examples = sampled.select("label", blocks.alias("blocks")).distinct()
    # Reapply the limit because any number of rows may share an id.
    rows = (
        examples.orderBy(F.xxhash64("blocks"), "label")
        .limit(2 * texts_per_label)
        .collect()
    )
    return [(row.label, list(map(bytes, row.blocks))) for row in rows]


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality model made of two compression dictionaries and their calibration weights.

    Without dictionaries, every text scores the class prior, `good_share`.
    """

    good_share: float
    dictionaries: tuple[bytes, ...] = ()
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        texts_per_label: int = 2000,
        blocks_per_text: int = 16,
    ) -> CompressionClassifier:
        """Train on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `quality` of 0 or 1).

        The sample is limited to `texts_per_label` ids per label, selected by hash, and up to
        `blocks_per_text` evenly spaced 1 KiB blocks per text. Calibration uses out-of-fold
        features, and the intercept is corrected for the sampled class balance.

        Null, invalid and conflicting labels are ignored, and examples are deduplicated. If either
        class has no examples, every text scores the fraction of good labels, or 1 if there are no
        valid labels, so that nothing is rejected by default.
        """
        quality = F.col("quality").cast("int")
        good_share = labels.filter(quality.isin(0, 1)).agg(F.avg(quality)).first()[0]
        examples = _collect_training_examples(
            docs, labels, texts_per_label, blocks_per_text
        )
        if len({label for label, _ in examples}) < 2:
            return cls(1.0 if good_share is None else good_share)
        examples.sort(key=lambda example: example[0])
        targets = np.array([label for label, _ in examples])
        texts = [text for _, text in examples]
        features = np.empty((len(texts), 4))
        for fold in range(min(_FOLDS, len(texts))):
            train_idx = np.flatnonzero(np.arange(len(texts)) % _FOLDS != fold)
            dictionaries = _train_dictionaries(
                [texts[i] for i in train_idx], targets[train_idx]
            )
            features[fold::_FOLDS] = _extract_features(
                dictionaries, texts[fold::_FOLDS]
            )
        intercept, *coefficients = _calibrate(features, targets)
        intercept += math.log(
            good_share / (1 - good_share) * (1 - targets.mean()) / targets.mean()
        )
        return cls(
            good_share, _train_dictionaries(texts, targets), (intercept, *coefficients)
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, computed over the full text."""
        if not self.dictionaries:
            return F.lit(self.good_share)
        return F.arrow_udf(lambda texts: map_slices(texts, self._scores), "double")(
            text
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(
            self.dictionaries, [_blocks(text) for text in as_bytes(texts)]
        )
        return pa.array(_logistic(features, self.weights))

    def classify(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score` and `predicted` (1 if the score is at least `threshold`) without a shuffle.

        The score depends only on the full `text`, so duplicate rows score the same. Null and empty
        texts carry no signal and get the score learned for the shortest texts. Existing `score`
        and `predicted` columns are overwritten, and empty input returns no rows.
        """
        scored = docs.withColumn("score", self.score(F.col("text")))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to the rows that `classify` predicts as good, leaving the columns unchanged."""
        return docs.filter(self.score(F.col("text")) >= threshold)
