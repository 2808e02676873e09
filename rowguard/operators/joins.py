"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.bloom import bit_mask, has_bits, word_index
from rowguard.functions.text import as_column
from rowguard.functions.top_values import merge_top_values, top_values_sketch
from rowguard.session import (
    get_broadcast_threshold,
    group_by_partition_bucket,
    get_shuffle_partitions,
)

JoinKeys = str | Sequence[str] | Mapping[str, Column | str]
JoinFunction = Callable[[DataFrame, DataFrame, JoinKeys], DataFrame]

# A key is hot if it accounts for at least 1/N of the rows, so there are at most N hot keys.
_MAX_HOT_KEYS = 100

# At this size the sketch's error is at most 0.35% of the rows, so it captures every hot key.
_MAX_TRACKED_KEYS = 500

# With a 10 MB broadcast threshold, a Bloom filter of ten million keys rejects 5 in 6 absent keys.
_BLOOM_BYTES_PER_WORD = 16
_BLOOM_BITS_PER_KEY = 2

# Keeps each task under 1 GB when one key makes up a third of a 64 GB micro-batch.
_MAX_SALTS = 32


def _key_columns(on: JoinKeys) -> dict[str, Column]:
    if isinstance(on, Mapping):
        return {name: as_column(value) for name, value in on.items()}
    return {name: as_column(name) for name in ([on] if isinstance(on, str) else on)}


def _key_hash(keys: Mapping[str, Column], lookup: DataFrame) -> Column:
    """Hash the join keys after casting to the lookup's types, so equal keys have equal hashes."""
    return F.xxhash64(
        *(key.try_cast(lookup.schema[name].dataType) for name, key in keys.items())
    )


def _equi_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str, *, by_hash: bool
) -> DataFrame:
    keys = _key_columns(on)
    aliases = {name: f"_lookup_key_{index}" for index, name in enumerate(keys)}
    conditions = [key == F.col(aliases[name]) for name, key in keys.items()]
    if by_hash:
        conditions.insert(0, _key_hash(keys, lookup) == F.xxhash64(*aliases.values()))
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def one_to_one_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Variant of `lookup_join` for two tables that each have one row per key.

    Keys cannot be skewed, so a side that was just aggregated by the key is not shuffled again.
    """
    return _equi_join(rows, lookup, on, how, by_hash=False)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Equi-join `rows` to `lookup`, adding the lookup's non-key columns. Null keys never match.

    `on` names the join keys common to both sides, or maps each key of `lookup` to an expression
    on `rows`. Deduplicate `lookup` by key first, unless fan-out is intended.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come
    directly from a shuffle and nothing downstream relies on the join's partitioning. A lookup
    that was just aggregated by its key violates the first condition, and grouping the result by
    that key violates the second. Also joining on the key's hash gives the join its own
    partitioning, which satisfies both. The hash comes first so that it also decides most
    comparisons when the sides are sorted.
    """
    return _equi_join(rows, lookup, on, how, by_hash=True)


def hot_key_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Variant of `lookup_join` for rows that may be exact duplicates; lookup keys must be unique.

    If neither side can be broadcast, two kinds of rows still avoid the shuffle: those rejected by
    a Bloom filter of the lookup, and those with hot keys, which AQE misses when duplicates
    compress to almost nothing. Both are joined to a broadcast of the hot lookup rows (at most
    100), and only the rest are shuffled. One profiling pass over the keys determines whether the
    split is worthwhile. It only affects how rows are routed, and nothing is persisted. A stream's
    keys are not known in advance, so they are all salted instead.
    """
    return chain_hot_key_joins(rows, lookup, [on], how)


def chain_hot_key_joins(
    rows: DataFrame, lookup: DataFrame, key_specs: Sequence[JoinKeys], how: str
) -> DataFrame:
    """Apply `hot_key_join` for each of `key_specs`, with no more scans of `rows` than one join."""

    def join_all(
        join: Callable[..., DataFrame], left: DataFrame, right: DataFrame
    ) -> DataFrame:
        return reduce(lambda joined, on: join(joined, right, on, how), key_specs, left)

    if (
        not key_specs
        or can_broadcast(lookup)
        or not rows.isStreaming
        and can_broadcast(rows)
    ):
        return join_all(lookup_join, rows, lookup)
    # Never split a stream: it would count as two sources and break checkpoint compatibility.
    if rows.isStreaming:
        return join_all(_salted_join, rows, lookup)
    row_hashes = [_key_hash(_key_columns(on), lookup) for on in key_specs]
    lookup_hash = F.xxhash64(*_key_columns(key_specs[0]))
    probed, hash_cols = _add_bloom_filtered_hashes(
        rows, row_hashes, lookup, lookup_hash
    )
    hot_hashes, is_selective = _profile_keys(probed, F.coalesce(*hash_cols))
    if not hot_hashes and not is_selective:
        return join_all(lookup_join, rows, lookup)
    needs_shuffle = reduce(
        or_, (F.isnotnull(c) & ~F.col(c).isin(hot_hashes) for c in hash_cols)
    )
    shuffle_rows, map_side_rows = (
        probed.filter(cond).drop(*hash_cols) for cond in (needs_shuffle, ~needs_shuffle)
    )
    hot_lookup = F.broadcast(lookup.filter(lookup_hash.isin(hot_hashes)))
    shuffle_joined = join_all(_join_after_prefilter, shuffle_rows, lookup)
    return shuffle_joined.union(join_all(lookup_join, map_side_rows, hot_lookup))


def prefilter_by_lookup(rows: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Bloom-filter `rows` by the keys in `lookup`, in one scan and without shuffling `rows`.

    Every matching row is kept, but the result may include false positives.
    """
    keys = _key_columns(on)
    probed, (hash_col,) = _add_bloom_filtered_hashes(
        rows, [_key_hash(keys, lookup)], lookup, F.xxhash64(*keys)
    )
    return probed.dropna(subset=hash_col).drop(hash_col)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    """Join with keys salted by input partition id, which spreads even duplicates across tasks."""
    num_salts = min(get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    return lookup_join(
        salted, replicated, {**_key_columns(on), "_salt": "_salt"}, how
    ).drop("_salt")


def _add_bloom_filtered_hashes(
    rows: DataFrame,
    row_hashes: Sequence[Column],
    lookup: DataFrame,
    lookup_hash: Column,
) -> tuple[DataFrame, list[str]]:
    """Add a column per hash, set to null where the key is definitely not in the lookup.

    Returns the DataFrame and the new column names. The Bloom filter is sized to the broadcast
    threshold, regardless of the size of the lookup.
    """
    hash_cols = {
        f"_suspect_{index}": row_hash for index, row_hash in enumerate(row_hashes)
    }
    word_count = get_broadcast_threshold(rows.sparkSession) // _BLOOM_BYTES_PER_WORD
    if word_count < 1:
        return rows.withColumns(hash_cols), list(hash_cols)
    words = lookup.groupBy(word_index(lookup_hash, word_count).alias("_word")).agg(
        F.bit_or(bit_mask(lookup_hash, _BLOOM_BITS_PER_KEY)).alias("_bits")
    )
    for name, row_hash in hash_cols.items():
        matches_word = word_index(row_hash, word_count) == F.col("_word")
        may_match = has_bits("_bits", bit_mask(row_hash, _BLOOM_BITS_PER_KEY))
        probed = rows.join(F.broadcast(words), matches_word, "left")
        rows = probed.withColumn(name, F.when(may_match, row_hash)).drop(
            "_word", "_bits"
        )
    return rows, list(hash_cols)


def _profile_keys(rows: DataFrame, key_hash: Column) -> tuple[list[int], bool]:
    """Return the hot values of `key_hash` and whether it is null for most rows."""
    partial = group_by_partition_bucket(rows).agg(
        top_values_sketch(key_hash, _MAX_TRACKED_KEYS).alias("sketch"),
        F.count(key_hash).alias("keyed"),
        F.count("*").alias("total"),
    )
    top_keys = merge_top_values("sketch", _MAX_HOT_KEYS, _MAX_TRACKED_KEYS)
    summary = partial.groupBy(F.lit(True)).agg(top_keys, F.sum("keyed"), F.sum("total"))
    _, estimates, non_null_count, total_count = summary.first() or (True, [], 0, 0)
    # The sketch treats null as a value, and NOT IN is never true if its list contains a null.
    hot_hashes = [
        item
        for item, n in estimates
        if item is not None and n * _MAX_HOT_KEYS >= non_null_count
    ]
    return hot_hashes, 2 * non_null_count < total_count


def _join_after_prefilter(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    """Join, emulating semi and anti joins so they are not pushed below the Bloom filter."""
    if how not in ("left_semi", "left_anti"):
        return lookup_join(rows, lookup, on, how)
    flagged = add_match_flag(rows, lookup.select(*_key_columns(on)), on, "_is_match")
    return flagged.filter(F.col("_is_match") == (how == "left_semi")).drop("_is_match")


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner join whose output is far larger than its inputs. Salt hot keys before calling.

    Repartitions explicitly, since AQE sizes tasks by input and would coalesce the work into a few.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), list(keys)
    )


def add_match_flag(
    rows: DataFrame,
    keys: DataFrame,
    on: JoinKeys,
    flag_col: str,
    join: JoinFunction = lookup_join,
) -> DataFrame:
    """Add a non-null `flag_col`, true if the row's key is in `keys`, which must be distinct."""
    flagged = join(rows, keys.withColumn(flag_col, F.lit(True)), on)
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast threshold."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)
