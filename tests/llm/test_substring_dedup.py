"""Tests for content-defined chunking and substring deduplication."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from rowguard.errors import InvalidSettingError
from rowguard.llm.gear_chunks import GearChunker, gear_hashes
from rowguard.llm.substring_dedup import remove_repeated_passages
from rowguard.sources.dataset import Dataset
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset


def compute_chunk_digests(text):
    return GearChunker().chunks([text.encode()])[-1].tolist()


def collect_words_by_id(df):
    return {row.doc_id: (row.text or "").encode().split() for row in df.collect()}


def brute_force_substring_dedup(rows, length):
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        doc_words = (text or "").encode().split()
        passages = [
            b" ".join(doc_words[n : n + length])
            for n in range(len(doc_words) - length + 1)
        ]
        duplicate_starts = [n for n, passage in enumerate(passages) if passage in seen]
        removed_positions = {
            pos for n in duplicate_starts for pos in range(n, n + length)
        }
        retained_words[doc_id] = [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]
        seen.update(passages)
    return retained_words


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(Random(1).randbytes(200), dtype=np.uint8)
    rolling_hash, expected = 0, []
    for pos in range(len(data)):
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(data[pos : pos + 1])[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    original = words(Random(2), 2000)
    before = compute_chunk_digests(" ".join(original))
    after = compute_chunk_digests(" ".join([*original[:50], "new", *original[50:]]))
    assert len(before) > 300 and len(set(before) - set(after)) <= 5


def test_batched_texts_are_chunked_fully_and_independently():
    rng = Random(3)
    texts = [prose(rng, count) for count in (0, 1, 9, 10, 11, 300, 0, 40)] + ["a " * 50]
    text_indices, starts, ends, digests = GearChunker().chunks(
        [text.encode() for text in texts]
    )
    assert (ends - starts).max() <= 10
    for i, text in enumerate(texts):
        assert digests[text_indices == i].tolist() == compute_chunk_digests(text)
        covered = {
            n
            for span in zip(starts[text_indices == i], ends[text_indices == i])
            for n in range(*span)
        }
        assert covered == set(range(len(text.split())))


def test_removes_only_long_duplicate_passages_from_later_documents(spark):
    rng = Random(4)
    passages = [words(rng, rng.randint(50, 90)) for _ in range(60)]
    passages += [rng.choices("abcdefghijklmnop", k=50) for _ in range(20)]
    short_passage = words(rng, 23)

    def build_document(passage, doc_id):
        prefix, suffix = (
            [f"{side}{doc_id}.{n}" for n in range(rng.randint(0, 30))] for side in "<>"
        )
        return " ".join(
            [*prefix, *passage, f"own{doc_id}", *short_passage, *suffix]
        ).replace(" on ", "\non ")

    texts = [build_document(passage, n) for n, passage in enumerate(passages * 3)]
    for row in remove_repeated_passages(documents(spark, enumerate(texts))).collect():
        text, passage = texts[row.doc_id], passages[row.doc_id % len(passages)]
        if row.doc_id < len(passages):
            assert (row.text, row.removed_words, row.removed_spans) == (text, 0, [])
            continue
        ((start, end),) = row.removed_spans
        assert row.text == text[:start] + text[end:]
        assert text[start:end].split() == passage
        assert row.removed_words == len(passage)


def test_removes_passage_at_minimum_length_but_keeps_shorter_substrings(spark):
    passage = words(Random(6), 50)
    variants = [passage[1:], passage[:-1], passage, passage, passage[1:]]
    texts = [
        " ".join([f"<{n}", *variant, f">{n}"]) for n, variant in enumerate(variants)
    ]
    result = remove_repeated_passages(documents(spark, enumerate(texts)))
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate([*texts[:3], "<3 >3", texts[4]])
    )


@pytest.mark.parametrize(
    "length, chunker",
    [(50, GearChunker()), (27, GearChunker()), (50, GearChunker(20, 12))],
)
def test_dedup_matches_brute_force_on_spliced_texts(spark, length, chunker):
    rng = Random(7)
    texts = [words(rng, 200), rng.choices("abc", k=200), ["a", "b"] * 60, ["ко"] * 80]
    for _ in range(300):
        texts.append([])
        for source_words in rng.choices(texts[:-1], k=rng.randint(1, 4)):
            start = rng.randrange(len(source_words))
            texts[-1] += source_words[start : start + rng.randint(20, 120)]
            texts[-1] += words(rng, rng.choice([0, 0, 1, 40]), "east")
    rng.shuffle(texts)
    separators = [" "] * 20 + ["\n", "  ", "\r\n\t"]
    texts = ["".join(word + rng.choice(separators) for word in text) for text in texts]
    result = remove_repeated_passages(
        documents(spark, enumerate(texts)), length, chunker
    )
    assert collect_words_by_id(result) == brute_force_substring_dedup(
        enumerate(texts), length
    )


def test_dedup_matches_brute_force_on_sample_corpus(spark, clinic_dir):
    docs = Dataset(spark, clinic_dir).read("documents").select("doc_id", "text")
    expected = brute_force_substring_dedup(docs.collect(), 50)
    assert collect_words_by_id(remove_repeated_passages(docs)) == expected


def test_handles_null_empty_duplicate_and_long_documents(spark):
    rng = Random(5)
    long_text = prose(rng, 150_000, "east")
    duplicate_text = prose(rng, 80)
    shared_text = prose(rng, 80)
    rows = [
        (1, long_text),
        (2, long_text),
        (3, None),
        (4, ""),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, shared_text),
        (6, shared_text),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (7, "again and " * 100)]))
    result = remove_repeated_passages(docs)
    expected = [(doc_id, "" if doc_id in (2, None) else text) for doc_id, text in rows]
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        [*expected, (7, "again and " * 100)]
    )
    assert preserves_other_columns(result, "removed_words")


def test_rejects_passage_length_too_short_for_chunker(spark):
    with pytest.raises(InvalidSettingError):
        remove_repeated_passages(documents(spark, []), passage_words=20)
