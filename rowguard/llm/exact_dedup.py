"""Exact deduplication using Patricia tries over the full bytes of each text to pick the id to keep.

Each task first combines its own duplicates in a small trie, so a text with millions of duplicates
is shuffled once per task. Texts are then repartitioned by length and content hash, and each task
merges its partition in one trie. Subtrees that do not fit in memory are spilled to shared storage
and repartitioned, so memory stays bounded even if the input size estimate is wrong.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.llm.arrays import as_bytes, map_slices, iter_slices
from rowguard.llm.radix_trie import Entry, RadixTrie
from rowguard.llm.rows import deduplicate_by_group, row_key
from rowguard.operators.joins import hot_key_join
from rowguard.session import get_shuffle_partitions
from rowguard.sources.scratch import materialize

TRIE_BYTES = 64 * 2**20

_COMBINER_BYTES = 2**23
_OUTPUT_BATCH_BYTES = 2**20


def _dedup_keys(texts: pa.Array, fold_case: bool) -> list[bytes]:
    return [text.lower() for text in as_bytes(texts)] if fold_case else as_bytes(texts)


def _text_digest(fold_case: bool) -> Column:
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(key).digest() for key in _dedup_keys(texts, fold_case)]
        )

    return F.arrow_udf(lambda texts: map_slices(texts, compute_digests), "binary")(
        "text"
    )


def _read_entries(batch: pa.RecordBatch, fold_case: bool = False) -> Iterator[Entry]:
    for row_slice in iter_slices(batch["key"]):
        rows = batch[row_slice]
        owners = [
            math.inf if owner is None else owner for owner in rows["owner"].to_pylist()
        ]
        yield from map(
            Entry,
            _dedup_keys(rows["key"], fold_case),
            owners,
            rows["copies"].to_pylist(),
        )


def _write_entries(
    entries: Iterable[Entry], *, settled: bool
) -> Iterator[pa.RecordBatch]:
    """Serialize entries to Arrow batches. Finalized (`settled`) keys are replaced by their SHA-256."""
    field_types = [pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    row_type = pa.struct(zip([*Entry._fields, "settled"], field_types))
    rows, batch_bytes = [], 0
    for key, owner, copies in entries:
        key = hashlib.sha256(key).digest() if settled else key
        rows.append((key, None if owner == math.inf else owner, copies, settled))
        if (batch_bytes := batch_bytes + len(key) + 100) >= _OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _combine_duplicates(
    batches: Iterator[pa.RecordBatch], fold_case: bool
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates map-side in a small trie, retaining the most frequent texts on flush."""

    def combine_entries() -> Iterator[Entry]:
        trie = RadixTrie()
        for batch in batches:
            for entry in _read_entries(batch, fold_case):
                trie.insert(entry)
            if trie.weight > _COMBINER_BYTES:
                entries = sorted(trie.entries(), key=lambda entry: -entry.copies)
                trie = RadixTrie()
                for entry in entries:
                    if entry.copies > 1 and trie.weight < _COMBINER_BYTES // 4:
                        trie.insert(entry)
                    else:
                        yield entry
        yield from trie.entries()

    return _write_entries(combine_entries(), settled=False)


def _finalize_duplicates(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie()

    def insert_and_spill() -> Iterator[Entry]:
        for batch in batches:
            for entry in _read_entries(batch):
                if not trie.insert(entry):
                    yield entry
                while (
                    trie.weight > trie_bytes and (subtree := trie.spill()) is not None
                ):
                    yield from subtree

    yield from _write_entries(insert_and_spill(), settled=False)
    yield from _write_entries(
        (entry for entry in trie.entries() if entry.copies > 1), settled=True
    )


def _find_duplicate_groups(
    entries_df: DataFrame, fold_case: bool, num_partitions: int, trie_bytes: int
) -> DataFrame:
    schema = "key binary, owner bigint, copies bigint, settled boolean"
    pending_df = entries_df.mapInArrow(
        partial(_combine_duplicates, fold_case=fold_case), schema
    )
    pass_results: list[DataFrame] = []
    while not pass_results or not pending_df.isEmpty():
        partitioned_df = pending_df.repartition(
            num_partitions, F.length("key"), F.xxhash64(F.lit(len(pass_results)), "key")
        )
        merged_df = materialize(
            partitioned_df.mapInArrow(
                partial(_finalize_duplicates, trie_bytes=trie_bytes), schema
            )
        )
        pass_results.append(merged_df.filter("settled"))
        pending_df = merged_df.filter(~F.col("settled"))
    return reduce(DataFrame.union, pass_results).select(
        F.col("key").alias("group"), "owner", "copies"
    )


def _verdicts(
    docs: DataFrame, keep: str, fold_case: bool, trie_bytes: int
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise InvalidSettingError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    # Tries store the smallest identifier; inverting its bits reverses the order without overflow.
    transform_id = F.bitwise_not if keep == "largest" else F.positive
    doc_id = F.col("doc_id").cast("bigint")
    text_bytes = F.octet_length("text").alias("size")
    members_df = materialize(
        docs.select(
            "doc_id",
            row_key().alias("row_key"),
            _text_digest(fold_case).alias("group"),
            text_bytes,
        )
    )
    total_bytes = members_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / trie_bytes)
    )
    entries_df = docs.select("text", transform_id(doc_id), F.lit(1)).toDF(
        *Entry._fields
    )
    groups_df = _find_duplicate_groups(
        entries_df, fold_case, num_partitions, trie_bytes
    )
    keep_id = F.coalesce(transform_id(F.col("owner")), doc_id)
    return hot_key_join(members_df, groups_df, "group").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("group")).alias("text_sha256"),
        "row_key",
        "group",
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    fold_case: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Map each row of `docs` (`doc_id`, `text`) to the row to keep among those with the same text.

    Returns `doc_id`, `keep_id` (the smallest or largest id, depending on `keep`), `group_size`,
    `kept` and `text_sha256`. With `fold_case`, only ASCII A-Z are lowercased before comparison.
    `trie_bytes` limits each task's trie and is exceeded only by a single text larger than the limit.

    Null text is treated as empty. Identical rows are each counted and get the same result. Null ids
    rank last and are kept only if the group has no non-null id. Other columns are ignored, and
    empty input returns no rows.
    """
    return _verdicts(docs, keep, fold_case, trie_bytes).drop("row_key", "group")


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    fold_case: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return one row per distinct text, as chosen by `find_exact_duplicates`, with all columns."""
    results_df = _verdicts(docs, keep, fold_case, trie_bytes)
    return deduplicate_by_group(docs, results_df.filter(F.col("group_size") > 1))
