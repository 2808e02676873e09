"""Language identification by word-first backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by its longest character n-grams, backing off to shorter ones only
if none of those is in the model. The language with the highest total score is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.llm.arrays import (
    WordBuffer,
    as_bytes,
    map_slices,
    enumerate_groups,
    counts_to_offsets,
    coalesce_batches,
    iter_slices,
)
from rowguard.llm.word_counts import (
    count_words,
    normalize_letters,
    get_most_frequent_items,
)
from rowguard.sources.scratch import materialize

UNDETERMINED = "und"

# A feature's `order` is its n-gram length in characters, or this sentinel for a whole word.
_WHOLE_WORD_ORDER = 0

_MAX_LANGUAGES = 1000
_NGRAM_BATCH_BYTES = 2**20


def _hash_ngrams(
    words: WordBuffer, selected_idx: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into `selected_idx` and the hash of each n-gram of the space-padded words."""
    char_offsets = np.flatnonzero(words.data & 0xC0 != 0x80)
    first_char = np.searchsorted(char_offsets, words.starts[selected_idx] - 1)
    last_char = np.searchsorted(char_offsets, words.ends[selected_idx])
    word_idx, positions = enumerate_groups(
        np.maximum(last_char - first_char + 2 - order, 0)
    )
    positions += first_char[word_idx]
    return word_idx, words.hash_spans(
        char_offsets[positions], char_offsets[positions + order]
    )


def _extract_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    """Yield word and n-gram counts. N-grams ignore word frequency, since they model unseen words."""
    for table in coalesce_batches(batches, 8 * _NGRAM_BATCH_BYTES):
        for label in pc.unique(table["label"]):
            label_rows = table.filter(pc.equal(table["label"], label))
            for row_slice in iter_slices(label_rows["word"], _NGRAM_BATCH_BYTES):
                words = WordBuffer(as_bytes(label_rows["word"][row_slice]))
                features_by_order = {
                    _WHOLE_WORD_ORDER: (
                        words.hashes(),
                        label_rows["count"][row_slice].to_numpy(),
                    )
                }
                for order in range(1, longest_ngram + 1):
                    _, hashes = _hash_ngrams(words, np.arange(len(words.starts)), order)
                    features_by_order[order] = np.unique(hashes, return_counts=True)
                for order, (hashes, counts) in features_by_order.items():
                    constant_columns = [
                        pa.repeat(value, len(counts)) for value in (label, order)
                    ]
                    columns = [*constant_columns, hashes.view(np.int64), counts]
                    yield pa.record_batch(
                        columns, ["label", "order", "feature", "count"]
                    )


class _FeatureTable:
    """Per-language log frequencies for features of one order, relative to a missing feature.

    A feature missing from a language is smoothed to half the frequency of the rarest known feature.
    """

    def __init__(self, rows: pd.DataFrame) -> None:
        rows = rows.sort_values(["feature", "language"])
        features, self._holders = np.unique(rows["feature"], return_counts=True)
        self._index, self._offsets = pd.Index(features), counts_to_offsets(
            self._holders
        )
        self._languages = rows["language"].to_numpy()
        self._gains = np.log(2 * rows["frequency"] / rows["frequency"].min()).to_numpy()

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each feature, or -1 if no language has it."""
        return self._index.get_indexer(hashes.view(np.int64))

    def add(
        self,
        totals: np.ndarray,
        text_idx: np.ndarray,
        feature_idx: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add weighted feature scores in place to `totals`, a text-by-language matrix."""
        match_idx, positions = enumerate_groups(self._holders[feature_idx])
        entry_idx = self._offsets[feature_idx][match_idx] + positions
        flat_idx = text_idx[match_idx] * totals.shape[1] + self._languages[entry_idx]
        gains = self._gains[entry_idx] * weights[match_idx]
        totals += np.bincount(flat_idx, gains, totals.size).reshape(totals.shape)


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A fitted model: `languages`, their log priors by word count, and a table per feature order."""

    languages: tuple[str, ...]
    log_shares: np.ndarray
    tables: Mapping[int, _FeatureTable]

    @classmethod
    def fit(
        cls, docs: DataFrame, *, model_size: int = 400_000, longest_ngram: int = 5
    ) -> LanguageIdentifier:
        """Fit on word and n-gram counts from the full `text` of every row with a non-null `lang`.

        The model keeps at most `model_size` features, split evenly across languages. Each language
        keeps its most frequent features, half of them words. Allow about 100,000 per language.
        Duplicate rows are each counted, and languages with no words are skipped.
        """
        word_counts_df = materialize(count_words(docs, F.col("lang")))
        language_totals_df = word_counts_df.groupBy("label").agg(F.sum("count"))
        word_totals = dict(
            language_totals_df.orderBy("label").limit(_MAX_LANGUAGES + 1).collect()
        )
        if len(word_totals) > _MAX_LANGUAGES or longest_ngram < 1:
            raise InvalidSettingError(
                f"a model needs n-grams, and at most {_MAX_LANGUAGES} languages"
            )
        schema = "label string, order bigint, feature bigint, count bigint"
        features_df = word_counts_df.mapInArrow(
            partial(_extract_features, longest_ngram=longest_ngram), schema
        )
        features_df = features_df.groupBy("label", "order", "feature").agg(
            F.sum("count").alias("count")
        )
        max_words = model_size // (2 * max(len(word_totals), 1))
        max_features = F.when(F.col("order") == _WHOLE_WORD_ORDER, max_words).otherwise(
            max_words // longest_ngram
        )
        rows = (
            get_most_frequent_items(
                features_df, ["label", "order"], "feature", max_features
            )
            .toArrow()
            .to_pandas()
        )
        rows["frequency"] = rows["count"] / rows["total"]
        rows["language"] = pd.Index(list(word_totals)).get_indexer(rows["label"])
        tables = {
            int(order): _FeatureTable(group) for order, group in rows.groupby("order")
        }
        return cls(
            tuple(word_totals),
            np.log([n / sum(word_totals.values()) for n in word_totals.values()]),
            tables,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its posterior probability as `score`, without a shuffle.

        Predictions depend only on the full `text`, so duplicate rows get the same result. The result
        is `und` with score 0 if the text is null or has no letters, or if the model is empty. Text
        in an unknown script gets the language with the highest prior, and ties are broken by name.
        Existing `lang_pred` and `score` columns are overwritten, and empty input returns no rows.
        """
        schema = "lang_pred string, score double"
        prediction = F.arrow_udf(
            lambda texts: map_slices(texts, self._verdicts), schema
        )("text")
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def _totals(self, words: WordBuffer) -> np.ndarray:
        totals = np.tile(self.log_shares, (len(words.counts), 1))
        word_to_text = np.repeat(np.arange(len(words.counts)), words.counts)
        unscored_idx = np.arange(len(word_to_text))
        for order in sorted(
            self.tables, key=lambda order: (order != _WHOLE_WORD_ORDER, -order)
        ):
            if not len(unscored_idx):
                break
            is_whole_word = order == _WHOLE_WORD_ORDER
            word_idx, hashes = (
                (unscored_idx, words.hashes())
                if is_whole_word
                else _hash_ngrams(words, unscored_idx, order)
            )
            feature_idx = self.tables[order].find(hashes)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            hit_counts = np.bincount(word_idx, minlength=len(unscored_idx))
            self.tables[order].add(
                totals,
                word_to_text[unscored_idx[word_idx]],
                feature_idx,
                1 / hit_counts[word_idx],
            )
            unscored_idx = unscored_idx[hit_counts == 0]
        return totals

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        if self.languages:
            texts = normalize_letters(texts)
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            totals = self._totals(WordBuffer(as_bytes(texts)))[has_letters]
            labels[has_letters] = np.array(self.languages, dtype=object)[
                totals.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                totals - totals.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])
