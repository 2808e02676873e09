"""Test language identification on synthetic languages against a per-word reference scorer."""

from __future__ import annotations

from collections import Counter
from math import exp, log
from random import Random

import pytest

from rowguard.llm.language import LanguageIdentifier
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    preserves_other_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


def sample(seed, count, length):
    random = Random(seed)
    languages = random.choices(list(SYLLABLES), [3, 2, 1], k=count)
    return [
        (n, prose(random, length, language), language)
        for n, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(None, None, "none"), (1, "123", "digits"), (2, "unlabelled", None)]
    return LanguageIdentifier.fit(
        documents(spark, [*sample(1, 90, 60), *invalid_rows]), model_size=3000
    )


def test_small_model_identifies_held_out_texts(spark, identifier):
    rows = identifier.predict(documents(spark, sample(2, 200, 6))).collect()
    assert all(row.lang_pred == row.lang and 1 / 3 <= row.score <= 1 for row in rows)


def test_handles_edge_case_texts(spark, identifier):
    random = Random(3)
    long_text = (
        f"{prose(random, 3000, 'north')} {prose(random, 100_000, 'south').upper()}"
    )
    language_by_text = {
        None: "und",
        "": "und",
        "12 + 3!": "und",
        "́": "und",
        long_text: "south",
        "ко2ра": "east",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in language_by_text] * 2)
    )
    predictions_df = identifier.predict(docs_df)
    assert to_multiset(predictions_df.select("text", "lang_pred")) == to_multiset(
        [*language_by_text.items()] * 2
    )
    assert predictions_df.filter("lang_pred = 'und' AND score != 0").isEmpty()
    assert preserves_other_columns(predictions_df, "lang_pred", "score")


def test_scores_back_off_from_words_to_shorter_ngrams(spark):
    training_texts = {"one": "abab abab abc ca", "two": "abab bébé cab cab cab dd"}

    def extract_features(word, order):
        padded = f" {word} "
        return (
            [padded[n : n + order] for n in range(len(padded) - order + 1)]
            if order
            else [word]
        )

    def compute_frequencies(text, order):
        words = set(text.split()) if order else text.split()
        counts = Counter(
            feature for word in words for feature in extract_features(word, order)
        )
        return {feature: count / counts.total() for feature, count in counts.items()}

    def score_word(word, language):
        for order in (0, 3, 2, 1):
            tables = {
                name: compute_frequencies(text, order)
                for name, text in training_texts.items()
            }
            floor = min(min(table.values()) for table in tables.values()) / 2
            if known_features := [
                f
                for f in extract_features(word, order)
                if any(f in t for t in tables.values())
            ]:
                return sum(
                    log(tables[language].get(f, floor)) for f in known_features
                ) / len(known_features)

    train_df = documents(
        spark, [(0, text, language) for language, text in training_texts.items()]
    )
    test_df = documents(
        spark, enumerate(["abab", "cab abc", "abé", "xbcx", "xdx", "霧", "ca abab xdx"])
    )
    for row in (
        LanguageIdentifier.fit(train_df, longest_ngram=3).predict(test_df).collect()
    ):
        unnormalized_scores = {
            language: len(text.split())
            * exp(sum(score_word(w, language) for w in row.text.split()))
            for language, text in training_texts.items()
        }
        assert row.lang_pred == max(unnormalized_scores, key=unnormalized_scores.get)
        assert row.score == pytest.approx(
            max(unnormalized_scores.values()) / sum(unnormalized_scores.values())
        )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some words")])
    assert LanguageIdentifier.fit(docs_df).predict(docs_df).first()[-2:] == ("und", 0)
