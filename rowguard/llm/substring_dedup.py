"""Cross-document substring deduplication using content-defined chunking.

Chunks are deduplicated by digest. A run of chunks that is also contiguous in one earlier document
is a copy, and is removed if it reaches the minimum passage length. Passage and chunk boundaries do
not align, so an exact pass follows, limited to the regions around runs of shared chunks. It
deduplicates each passage-length span not contained in such a copy by the span's own digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.llm.arrays import (
    WordBuffer,
    as_bytes,
    decode_texts,
    counts_to_offsets,
    coalesce_batches,
    iter_slices,
    window_hashes,
)
from rowguard.llm.gear_chunks import GearChunker
from rowguard.llm.rows import join_decisions, row_key
from rowguard.operators.joins import one_to_one_join, prefilter_by_lookup
from rowguard.sources.scratch import materialize

# Extracts a batch's spans as arrays of row index, first word, exclusive end word and digest.
_SpanExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]

# Text bytes per coalesced batch in the chunking and exact passes, about 500,000 spans in each.
_CHUNKED_BYTES, _CHECKED_BYTES = 2**24, 2**22

# The fields of a row key. Spark sorts top-level columns much faster than a struct.
_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def _deduplicate_and_sort(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
    index_by_key = {
        (doc_id is None, doc_id, text_hash): i
        for i, (doc_id, text_hash) in enumerate(keys)
    }
    return batch.take([index_by_key[key] for key in sorted(index_by_key)])


def _build_span_rows(
    batches: Iterator[pa.RecordBatch], spans: _SpanExtractor, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans as rows, setting `origin` on those shared by documents in the same batch.

    Only the first occurrence of a span keeps its `digest`. Its `again` column lists any repeats
    within the same document.
    """
    for batch in map(_deduplicate_and_sort, coalesce_batches(batches, size)):
        slice_spans = []
        for row_slice in iter_slices(batch["text"]):
            doc_idx, *span_fields = spans(batch[row_slice])
            slice_spans.append((doc_idx + row_slice.start, *span_fields))
        doc_idx, start, end, digests = map(np.concatenate, zip(*slice_spans))
        _, first_idx, digest_ids = np.unique(
            digests, return_index=True, return_inverse=True
        )
        first_idx = first_idx[digest_ids]
        text_hashes = batch["text_hash"].to_numpy()[doc_idx]
        in_later_doc = doc_idx[first_idx] != doc_idx
        is_unshared = (
            np.bincount(digest_ids[in_later_doc], minlength=len(digest_ids))[digest_ids]
            == 0
        )
        origins = text_hashes[first_idx] ^ (start - start[first_idx])
        packed_spans = start << 32 | end
        is_repeat = ~in_later_doc & (first_idx != np.arange(len(digest_ids)))
        repeats = packed_spans[is_repeat][
            np.argsort(first_idx[is_repeat], kind="stable")
        ]
        offsets = counts_to_offsets(
            np.bincount(first_idx[is_repeat], minlength=len(digest_ids))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "text_hash": text_hashes,
                "words": packed_spans,
                "again": pa.ListArray.from_arrays(
                    offsets.astype(np.int32),
                    repeats,
                    mask=pa.array(np.diff(offsets) == 0),
                ),
                "origin": pa.array(origins, mask=is_unshared),
                "digest": pa.array(digests, mask=in_later_doc),
            }
        ).filter(~is_repeat)


def _find_shared_spans(
    keyed_docs: DataFrame, spans: _SpanExtractor, size: int
) -> DataFrame:
    """Find spans that occur in multiple documents, shuffling each digest once per `size` bytes.

    `origin` is null in the earliest document. In the others it encodes an earlier document with the
    span and the span's shift in position, so it is constant across a copied run.
    """
    id_type = keyed_docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, text_hash bigint, words bigint, again array<bigint>, "
        "origin bigint, digest bigint"
    )
    rows = keyed_docs.mapInArrow(
        partial(_build_span_rows, spans=spans, size=size), schema
    ).withColumns(
        {
            "is_later": F.col("digest").isNull(),
            "digest": F.coalesce("digest", F.xxhash64(*_DOCUMENT_KEY_COLUMNS)),
        }
    )
    digest_window = Window.partitionBy("digest").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "words"
    )
    full_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    oldest, newest = (
        F.struct(
            *(
                agg_fn(name).over(full_window).alias(name)
                for name in _DOCUMENT_KEY_COLUMNS
            )
        )
        for agg_fn in (F.first, F.last)
    )
    annotated = rows.withColumns(
        {
            "oldest": oldest,
            "newest": newest,
            "oldest_words": F.first("words").over(full_window),
        }
    )
    doc_key = F.struct(*_DOCUMENT_KEY_COLUMNS)
    start = F.shiftright("words", 32)
    relative_offset = start - F.shiftright("oldest_words", 32)
    origin = F.when(F.col("is_later"), F.col("origin")).when(
        F.col("oldest") != doc_key,
        relative_offset.bitwiseXOR(F.col("oldest.text_hash")),
    )
    shared = annotated.filter(
        F.col("origin").isNotNull() | (F.col("oldest") != F.col("newest"))
    )
    occurrences = F.explode(
        F.array_prepend(F.coalesce("again", F.array()), F.col("words"))
    )
    return shared.withColumn("words", occurrences).select(
        *_DOCUMENT_KEY_COLUMNS,
        origin.alias("origin"),
        start.alias("first"),
        F.col("words").bitwiseAND(0xFFFFFFFF).alias("end"),
    )


def _merged(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping spans that have the same document and `group_cols` values."""
    window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS, *group_cols).orderBy("first")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_run_start = F.when(
        F.col("first") > F.coalesce(prev_max_end, F.lit(-1)), F.col("first")
    )
    run_start = F.max("opening").over(window.rowsBetween(Window.unboundedPreceding, 0))
    runs = spans.withColumn("opening", new_run_start).withColumn("first", run_start)
    return runs.groupBy(*_DOCUMENT_KEY_COLUMNS, *group_cols, "first").agg(
        F.max("end").alias("end")
    )


def _join_regions(keyed_docs: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join documents to their lists of `regions`, deduplicating rows before the shuffle."""
    region_list = F.collect_list(F.struct("first", "end", "is_copied")).alias("regions")
    regions_by_doc = materialize(
        regions.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(region_list)
    )
    key = F.struct(*_DOCUMENT_KEY_COLUMNS).alias("row_key")
    texts = prefilter_by_lookup(
        keyed_docs, regions_by_doc, _DOCUMENT_KEY_COLUMNS
    ).select(key, "text")
    joined = one_to_one_join(
        texts.dropDuplicates(["row_key"]),
        regions_by_doc.select(key, "regions"),
        "row_key",
        "inner",
    )
    return joined.select("row_key.*", "text", "regions")


def _find_candidate_passages(
    rows: pa.RecordBatch, length: int
) -> tuple[np.ndarray, ...]:
    """Find spans of `length` words contained in one of a text's `regions`, but not a copied one."""
    words = WordBuffer(as_bytes(rows["text"]))
    doc_idx = pc.list_parent_indices(rows["regions"]).to_numpy()
    first, end, is_copied = map(np.asarray, pc.list_flatten(rows["regions"]).flatten())
    low = words.first[doc_idx] + np.maximum(first, 0)
    high = np.maximum(
        words.first[doc_idx] + np.minimum(end, words.counts[doc_idx]) - length + 1, low
    )

    def build_start_mask(region_mask: np.ndarray) -> np.ndarray:
        count = partial(np.bincount, minlength=len(words.starts) + 1)
        return np.cumsum(count(low[region_mask]) - count(high[region_mask])) > 0

    starts = np.flatnonzero(build_start_mask(~is_copied) & ~build_start_mask(is_copied))
    doc_idx = np.searchsorted(words.first, starts, side="right") - 1
    first = starts - words.first[doc_idx]
    digests = window_hashes(words.hashes(), starts, length)
    return doc_idx, first, first + length, digests.view(np.int64)


def _find_repeated_runs(
    docs: DataFrame, passage_words: int, chunker: GearChunker
) -> DataFrame:
    """Return each document's `runs` of words covered by a passage from an earlier document."""
    length = F.col("end") - F.col("first")
    keyed_docs = docs.select(row_key().alias("row_key"), "text").select(
        "row_key.*", "text"
    )
    chunks = _find_shared_spans(
        keyed_docs, lambda rows: chunker.chunks(as_bytes(rows["text"])), _CHUNKED_BYTES
    )
    chunk_runs = materialize(
        _merged(chunks.repartition(*_DOCUMENT_KEY_COLUMNS), "origin")
    )
    copied = (
        chunk_runs.dropna(subset="origin")
        .filter(length >= passage_words)
        .drop("origin")
    )

    before, after = chunker.margins
    candidates = _merged(chunk_runs).filter(length >= passage_words - chunker.slack)
    candidates = candidates.withColumns(
        {"first": F.col("first") - before, "end": F.col("end") + after}
    )
    regions = copied.withColumn("is_copied", F.lit(True)).union(
        candidates.select("*", F.lit(False))
    )
    passages = _find_shared_spans(
        _join_regions(keyed_docs, regions),
        partial(_find_candidate_passages, length=passage_words),
        _CHECKED_BYTES,
    )
    runs = _merged(copied.union(passages.dropna(subset="origin").drop("origin")))
    sorted_runs = F.sort_array(F.collect_list(F.array("first", "end"))).alias("runs")
    runs_by_doc = runs.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(sorted_runs)
    return materialize(
        runs_by_doc.select(F.struct(*_DOCUMENT_KEY_COLUMNS).alias("row_key"), "runs")
    )


def _remove_runs(text: str, runs: list[list[int]]) -> dict:
    # Encode one byte per character so that byte offsets equal code point offsets.
    starts = np.append(
        WordBuffer([text.encode("ascii", "replace")]).starts - 1, len(text)
    )
    spans = list(map(tuple, starts[runs].tolist()))
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    remaining = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return {
        "text": remaining,
        "spans": spans,
        "words": sum(end - first for first, end in runs),
    }


def _remove_runs_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct(
        {"text": pa.string(), "spans": pa.list_(span_type), "words": pa.int64()}
    )
    results = (
        doc_runs and _remove_runs(text, doc_runs)
        for text, doc_runs in zip(decode_texts(texts), runs.to_pylist())
    )
    return pa.array(results, result_type, size=len(texts))


def remove_repeated_passages(
    docs: DataFrame, passage_words: int = 50, chunker: GearChunker = GearChunker()
) -> DataFrame:
    """Remove passages from each `text` that also occur in a document with a smaller `doc_id`.

    Every such passage of at least `passage_words` words is removed in full, and shorter matches are
    kept. The `chunker` affects performance but not the result. Matching is case-sensitive and
    ignores the type and amount of whitespace between words. Repeats within one text are kept.

    Returns all rows and columns with the updated `text`, and adds `removed_words` and
    `removed_spans` (`start`, `end` in code points of the original text), replacing any existing
    columns with those names.

    Null and empty texts are unchanged, and a full copy becomes empty if it has at least
    `passage_words` words. Duplicate rows count as one document and get the same result. Null ids
    sort last, and texts with the same id are ordered by hash. Empty input returns no rows.
    """
    if passage_words <= chunker.slack:
        raise InvalidSettingError(
            f"these chunks only find passages of over {chunker.slack} words"
        )
    runs = _find_repeated_runs(docs, passage_words, chunker)
    spans_type = "array<struct<start: bigint, end: bigint>>"
    deduped = F.arrow_udf(
        _remove_runs_batch, f"text string, spans {spans_type}, words bigint"
    )(F.when(F.col("runs").isNotNull(), F.col("row.text")), "runs")
    row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField("removed_words", F.coalesce("cut.words", F.lit(0)))
        .withField("removed_spans", F.coalesce("cut.spans", F.array().cast(spans_type)))
    )
    return (
        join_decisions(docs, runs)
        .withColumn("cut", deduped)
        .select(row.alias("row"))
        .select("row.*")
    )
