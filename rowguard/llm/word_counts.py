"""Corpus word frequencies, where a word is a lowercased sequence of letters."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.llm.arrays import coalesce_batches, iter_slices, sanitize_utf8
from rowguard.sources.scratch import materialize

_COUNT_BATCH_BYTES = 2**23


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything but letters and combining marks with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(sanitize_utf8(texts)), r"[^\pL\pM ]+", " "
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _COUNT_BATCH_BYTES):
        for label in pc.unique(batch["label"]):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for text_slice in iter_slices(texts, _COUNT_BATCH_BYTES):
                words = pc.list_flatten(
                    pc.ascii_split_whitespace(normalize_letters(texts[text_slice]))
                )
                unique_words, counts = pc.value_counts(words).flatten()
                columns = {
                    "label": pa.repeat(label, len(unique_words)),
                    "word": unique_words,
                    "count": counts,
                }
                yield pa.record_batch(columns).filter(pc.not_equal(unique_words, ""))


def count_words(docs: DataFrame, label: Column) -> DataFrame:
    """Return the `count` per `label` and `word` over the full `text`, skipping null labels."""
    labelled_docs = docs.select(label.cast("string").alias("label"), "text").dropna()
    partial_counts = labelled_docs.mapInArrow(
        _count, "label string, word string, count bigint"
    )
    return partial_counts.groupBy("label", "word").agg(F.sum("count").alias("count"))


def get_most_frequent_items(
    counts: DataFrame, group_columns: list[str], item_column: str, limit: Column
) -> DataFrame:
    """Return up to `limit` items with the highest `count` per group, with the group's `total`.

    The number of groups must be bounded. The cutoff comes from a histogram of counts, so a group's
    items are never sorted or collected. A few hash bits break ties, since most items in a small
    corpus have tied counts.
    """
    level = F.col("count") * 256 + F.pmod(F.xxhash64(item_column), 256)
    counts = materialize(counts).withColumn("level", level)
    group_window = Window.partitionBy(*group_columns)
    histogram = counts.groupBy(*group_columns, "level").agg(
        F.count("*").alias("n"), F.sum("count").alias("sum")
    )
    rank = F.sum("n").over(group_window.orderBy(F.desc("level")))
    ranked = histogram.withColumns(
        {"rank": rank, "total": F.sum("sum").over(group_window)}
    )
    top_levels = ranked.filter(F.col("rank") <= limit).groupBy(*group_columns, "total")
    cutoffs = F.broadcast(top_levels.agg(F.min("level").alias("cut_off")))
    return (
        counts.join(cutoffs, group_columns)
        .filter("level >= cut_off")
        .drop("level", "cut_off")
    )


def get_most_frequent_words(
    docs: DataFrame, limit: int, min_length: int, max_length: int
) -> list[str]:
    """Return up to `limit` words within the length range, by descending frequency."""
    counts = count_words(docs, F.lit("")).filter(
        F.length("word").between(min_length, max_length)
    )
    top_words = get_most_frequent_items(
        counts, ["label"], "word", F.lit(limit)
    ).collect()
    return [
        row.word for row in sorted(top_words, key=lambda row: (-row["count"], row.word))
    ]
