"""Tests that mixed text and packed tokens match their plans and input documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.llm.mixing import interleave_blocks, schedule_sources
from rowguard.llm.packing import pack_batches, build_padded_batches
from rowguard.llm.tokens import END_OF_TEXT, read_vocabulary, token_count, token_ids
from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns
from tests.support import to_multiset


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = rng.choices(list(SYLLABLES), k=60)
    regular_docs = [
        (n, prose(rng, rng.randint(1, 90), s), s, s) for n, s in enumerate(sources)
    ]
    long_doc = (70, "a\U0001f600\n" * 3000, None, "north")
    return [
        *regular_docs,
        regular_docs[0],
        long_doc,
        (71, "", None, None),
        (None, None, None, None),
    ]


def test_padded_batches_match_plan_and_decode_to_input_text(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    text_col = F.col("text")
    options = {"context": 128, "buckets": 4, "token_budget": 512}
    vocabulary = {rank: token for token, rank in read_vocabulary().items()} | {
        END_OF_TEXT: b"\0"
    }
    actual_plan = Counter()
    decoded = defaultdict(dict)
    for batch in build_padded_batches(
        docs, token_ids(text_col), END_OF_TEXT, **options
    ).collect():
        assert sum(map(len, batch.input_ids)) <= options["token_budget"]
        sequences = zip(
            batch.doc_ids, batch.token_starts, batch.lengths, batch.input_ids
        )
        for row_index, (doc_id, start, length, ids) in enumerate(sequences):
            assert ids[length:] == [END_OF_TEXT] * (batch.padded_length - length)
            actual_plan[
                doc_id, start, length, batch.bucket, len(ids), batch.batch_id, row_index
            ] += 1
            decoded[doc_id][start] = b"".join(map(vocabulary.get, ids[:length]))
    assert actual_plan == to_multiset(
        pack_batches(docs, token_count(text_col), **options)
    )
    for doc_id, text, *_ in rows:
        pieces = (piece for _, piece in sorted(decoded[doc_id].items()))
        assert b"".join(pieces).decode() == f"{text or ''}\0"


def test_interleaved_blocks_match_schedule(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    weights = {"north": 3, "east": 0, None: 2}
    texts = {doc_id: f"{text or ''}|" for doc_id, text, *_ in rows}
    expected = defaultdict(list)
    for piece in (
        schedule_sources(docs, weights, block_size=100).dropna(subset="slot").collect()
    ):
        expected[piece.slot, piece.in_mix].append(piece)
    for block in interleave_blocks(
        docs, weights, block_size=100, separator="|"
    ).collect():
        pieces = expected.pop((block.slot, block.in_mix))
        assert len(block.text) == sum(
            piece.piece_end - piece.piece_start for piece in pieces
        )
        assert to_multiset(
            zip(block.doc_ids, block.sources, block.text.split("|"))
        ) == to_multiset(
            (
                p.doc_id,
                p.source,
                texts[p.doc_id][p.piece_start : p.piece_end].removesuffix("|"),
            )
            for p in pieces
        )
    assert not expected


def test_empty_input_returns_no_batches_or_blocks(spark):
    docs = documents(spark, [])
    assert (
        build_padded_batches(docs, token_ids(F.col("text")), END_OF_TEXT).collect()
        == []
    )
    assert interleave_blocks(docs).collect() == []


def test_rejects_multi_character_separator(spark):
    with pytest.raises(InvalidSettingError):
        interleave_blocks(documents(spark, []), separator="\r\n")
