"""Test the compression classifier on held-out synthetic prose and low-quality text."""

from __future__ import annotations

from random import Random

import pytest

from rowguard.llm.quality import CompressionClassifier
from tests.llm.corpus import (
    documents,
    junk,
    preserves_other_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import column, make_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts(seed, count):
    random = Random(seed)
    return [
        (n, (prose if n % 4 else junk)(random, random.randint(30, 400)))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_labels = [(None, 1), (1, None), (2, 7), (3, 0), (999, 0)]
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(200)] * 2 + invalid_labels,
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*generate_labelled_texts(1, 200), (5, None), (None, "a")])
    )
    return CompressionClassifier.fit(docs_df, labels_df, texts_per_label=40)


def test_classifies_held_out_texts_with_calibrated_scores(spark, classifier):
    rows = classifier.classify(
        documents(spark, generate_labelled_texts(2, 200))
    ).collect()
    assert all(
        row.predicted == (row.doc_id % 4 > 0) == (row.score >= 0.7) for row in rows
    )
    assert sum(row.score for row in rows) / len(rows) == pytest.approx(0.75, abs=0.02)


def test_drops_long_low_quality_text_with_high_quality_prefix(spark, classifier):
    random = Random(3)
    rows = [
        (1, prose(random, 2000) + junk(random, 100_000)),
        (2, junk(random, 2000) + prose(random, 100_000)),
    ]
    assert column(classifier.keep_good(documents(spark, rows)), "doc_id") == {2: 1}


def test_scores_null_empty_and_duplicate_texts(spark, classifier):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, None), (None, ""), (3, "x"), (3, "x")])
    )
    scored_df = classifier.classify(docs_df)
    scores = dict(scored_df.select("text", "score").distinct().collect())
    assert scored_df.count() == 4 and len(scores) == 3
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert preserves_other_columns(scored_df, "score", "predicted")


@pytest.mark.parametrize(("marks", "score"), [([], 1), ([1, 1], 1), ([0], 0)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs_df = documents(spark, [(0, "a"), (1, "b")])
    model = CompressionClassifier.fit(
        docs_df, make_dataframe(spark, LABELS_SCHEMA, enumerate(marks))
    )
    assert column(model.classify(docs_df), "score") == {score: 2}


def test_fits_and_scores_with_two_minimal_examples(spark):
    docs_df = documents(spark, [(0, None), (1, "b")])
    model = CompressionClassifier.fit(
        docs_df, make_dataframe(spark, LABELS_SCHEMA, [(0, 0), (1, 1)])
    )
    assert all(0 <= score <= 1 for score in column(model.classify(docs_df), "score"))
