"""Tests for the corpus queries and pipeline, using sample and empty tables."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rowguard.llm import queries
from rowguard.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    column,
    query_duckdb,
)

QUERIES = [
    queries.quality_scores,
    queries.source_schedule,
    queries.training_batches,
    queries.nearest_vectors,
    queries.personal_data_surrogates,
    queries.repeated_passages,
    queries.near_copies,
    queries.language_predictions,
    queries.exact_copies,
    queries.secret_findings,
    corpus_pipeline.run,
]


def write_corpus(data_dir, docs=(), labels=()):
    tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, docs),
        "labels": make_arrow_table("doc_id bigint, quality int", labels),
        "embeddings": make_arrow_table("vec_id bigint, embedding array<float>", []),
    }
    data_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.near_copies, queries.NEAR_COPIES_SQL),
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
    ],
    ids=["nearest_vectors", "near_copies", "exact_copies"],
)
def test_query_matches_reference_sql(spark, clinic_dir, query, statement):
    assert_matches_sql(query(spark, clinic_dir), statement, clinic_dir)


@pytest.mark.parametrize(
    ("query", "truths", "answer", "fold", "least"),
    [
        (
            queries.quality_scores,
            "SELECT doc_id, quality FROM labels",
            "predicted",
            (2, 4),
            0.95,
        ),
        (
            queries.language_predictions,
            "SELECT doc_id, lang FROM documents",
            "lang_pred",
            (1, 3),
            0.98,
        ),
    ],
    ids=["quality", "language"],
)
def test_held_out_accuracy(spark, clinic_dir, query, truths, answer, fold, least):
    labels = dict(query_duckdb(clinic_dir, truths))
    rows = query(spark, clinic_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % fold[1] == fold[0])
        for row in rows
    )
    is_correct = [
        row[answer] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= least * len(is_correct) > 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng = Random(1)
    texts = [(n, (prose if n % 3 else junk)(rng, 60)) for n in range(60)]

    def score_corpus(name, tampered):
        id_hashes = [crc32(str(n).encode()) for n, _ in texts]
        docs = [
            (n, text, "x" if tampered and id_hashes[n] % 3 == 1 else "ab"[n % 2])
            for n, text in texts
        ]
        labels = [
            (n, int((n % 3 > 0) != (tampered and id_hashes[n] % 4 == 2)))
            for n, _ in texts
        ]
        data_dir = write_corpus(tmp_path / name, docs, labels)
        return [
            to_multiset(query(spark, data_dir))
            for query in (queries.quality_scores, queries.language_predictions)
        ]

    assert score_corpus("honest", False) == score_corpus("tampered", True)


def test_digest_covers_only_pattern_matched_secrets(spark, tmp_path):
    # The token and password are fake test credentials.
    docs = [(1, f"é token={'ab' * 16} pwd=qwerty1"), (2, None)]
    pattern_spans = "assign:2:40,hex:8:40"
    all_spans = f"{pattern_spans},weak:8:40,weak:45:52"
    assert to_multiset(
        queries.secret_findings(spark, write_corpus(tmp_path, docs))
    ) == {
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            all_spans,
            2,
            0,
        ): 1,
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0, 0): 1,
    }


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(max_workers=6) as pool:
        assert not any(
            pool.map(lambda query: query(spark, data_dir).collect(), QUERIES)
        )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(2)
    good_docs = [
        (n, prose(rng, 400), "north", "hot" if n % 3 else f"s{n % 4}")
        for n in range(150)
    ]
    junk_docs = [(n, junk(rng, 200), "north", "hot") for n in range(150, 190)]
    duplicates = [
        (200, *good_docs[0][1:]),
        good_docs[3],
        (201, good_docs[6][1] + " more", "north", "s2"),
    ]
    null_id_docs = [(None, prose(rng, 100), None, None)]
    data_dir = write_corpus(
        tmp_path, good_docs + junk_docs, [(n, int(n < 150)) for n in range(190)]
    )
    dfs = [
        with_conflicting_columns(
            documents(spark, good_docs + junk_docs + duplicates + null_id_docs)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], data_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, packed = (
        column(df, "doc_id") for df in dfs
    )
    assert set(raw - filtered) == set(range(150, 190))
    assert filtered - exact_deduped == {0: 1, 3: 1}
    assert exact_deduped - near_deduped == {201: 1}
    assert sum(n % 3 > 0 for n in (near_deduped - mixed) if n) > 30 and len(mixed) > 90
    assert packed == mixed


def test_every_stage_handles_null_rows(spark, tmp_path):
    docs = documents(spark, [(None, None), (None, None), (1, "")])
    data_dir = write_corpus(tmp_path)
    assert [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [3, 1, 3, 3, 3]
