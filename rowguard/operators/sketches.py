"""Compact, mergeable sketches for distinct counts, frequent values and set membership."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.functions.bloom import bit_mask, has_bits, word_index
from rowguard.functions.top_values import merge_top_values, top_values_sketch
from rowguard.operators.joins import lookup_join
from rowguard.session import group_by_partition_bucket
from rowguard.sources.folders import write_folder

# Two keys per 64-bit word and seven bits per key give a false positive rate of about 1 in 2,000.
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 7

# A top-k list of this size is guaranteed to include every value with this share of the rows.
_LISTED_VALUES, _TRACKED_VALUES = 2000, 10_000
_GUARANTEED_CANDIDATE_SHARE = 0.001


def estimate_distinct_counts(
    df: DataFrame, key: str, period: Column, value_col: str, precision: int = 14
) -> DataFrame:
    """Return a distinct count `estimate` per key and `period`, plus a rollup in period ``all``.

    Each period gets a HyperLogLog sketch with 2**`precision` registers (a standard error of 0.8%
    by default), and the rollup merges those sketches instead of rescanning the input.
    """
    sketches = df.groupBy(key, period.alias("period")).agg(
        F.hll_sketch_agg(value_col, precision).alias("sketch")
    )
    periods = F.explode(F.array("period", F.lit("all"))).alias("period")
    return (
        sketches.select(key, periods, "sketch")
        .groupBy(key, "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    )


def find_frequent_values(
    events: DataFrame,
    value_col: str,
    event_id_col: str,
    min_share: float,
    precision: int = 20,
) -> DataFrame:
    """Return the values whose event count `estimate` is at least `min_share` of the total.

    Events with a null value are ignored. The first pass finds candidate heavy hitters by row
    count, and the second sketches only their event ids, so a redelivered event counts once. No
    events are shuffled. If duplicates make the first pass unreliable, every value is sketched.
    The default precision gives a relative standard error of 0.1%.
    """
    events = events.dropna(subset=[value_col])
    id_sketch = F.hll_sketch_agg(event_id_col, precision).alias("event_ids")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("event_ids"))
    partial = group_by_partition_bucket(events).agg(
        top_values_sketch(F.col(value_col), _TRACKED_VALUES).alias("values"),
        F.count("*").alias("rows"),
        id_sketch,
    )
    top_values = merge_top_values("values", _LISTED_VALUES, _TRACKED_VALUES)
    summary = partial.groupBy(F.lit(True)).agg(top_values, F.sum("rows"), estimate)
    _, value_counts, total_rows, distinct_events = summary.first() or (True, [], 0, 0)
    min_count = distinct_events * min_share
    if min_count >= total_rows * _GUARANTEED_CANDIDATE_SHARE:
        candidates = [item for item, count in value_counts if count >= min_count / 2]
        events = events.filter(F.col(value_col).isin(candidates))
    grouped = (
        group_by_partition_bucket(events, value_col).agg(id_sketch).groupBy(value_col)
    )
    return grouped.agg(estimate.alias("estimate")).filter(
        F.col("estimate") >= min_count
    )


def set_fingerprint(member: Column | str) -> Column:
    """Aggregate members, which must be distinct, into an order-independent set fingerprint.

    It sums 192 bits of each member's SHA-256, so no set is ever collected. Nulls are skipped.
    """
    digest = F.sha2(member, 256)
    parts = (F.conv(F.substring(digest, 1 + 16 * i, 16), 16, 10) for i in range(3))
    return F.array(*(F.sum(part.cast("decimal(28,0)")) for part in parts))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter persisted as a table, so it is broadcast only when small enough."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, keys: DataFrame, path: str) -> BloomFilter:
        """Build a Bloom filter from the distinct rows of `keys` and write it to `path`."""
        word_count = keys.count() // _KEYS_PER_WORD + 1
        key_hash = F.xxhash64(*keys.columns)
        words = keys.groupBy(word_index(key_hash, word_count).alias("word_no")).agg(
            F.bit_or(bit_mask(key_hash, _BITS_PER_KEY)).alias("bits"),
            F.lit(word_count).cast("bigint").alias("word_count"),
        )
        return cls(write_folder(words, path), word_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomFilter:
        """Load a Bloom filter from `path`."""
        words = spark.read.parquet(path)
        first_row = words.first()
        return cls(words, first_row.word_count if first_row else 1)

    def screen(self, df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
        """Add `flag_col`, true for every key in the filter and for rare false positives."""
        words = self.words.select("word_no", F.col("bits").alias("_bits"))
        key_hash = F.xxhash64(*keys)
        probed = lookup_join(
            df, words, {"word_no": word_index(key_hash, self.word_count)}
        )
        may_be_present = has_bits("_bits", bit_mask(key_hash, _BITS_PER_KEY))
        return probed.withColumn(flag_col, may_be_present).drop("_bits")
