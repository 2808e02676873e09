"""An exact set-similarity self-join that avoids enumerating all pairs sharing a frequent item.

It uses the length and position filters of Xiao, Wang, Lin and Yu (2008) with the extended prefixes
of Wang, Li and Feng (2012). Items are ordered by ascending frequency, and two sets are joined on
the rarer half of their required overlap. Both must have enough items remaining from that position,
which prunes a frequent item for all sets except those that contain little else. Only pairs with
enough prefix matches are verified in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.operators.joins import lookup_join, fan_out_join
from rowguard.operators.rows import count_by_key
from rowguard.sources.scratch import materialize

# Keeps floating-point error from excluding a candidate that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 - 1e-9


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {c: c + suffix for c in ("owner", "size", "remaining")}
    )


def find_shared_items(memberships: DataFrame) -> DataFrame:
    """Return the memberships whose item has multiple owners, with the `size` of the owner's set and
    `remaining`, the number of items in that set that are at least as frequent as this one.
    """
    with_frequency = lookup_join(
        memberships, count_by_key(memberships, "item", "popularity"), "item"
    )
    # Even a large set has few distinct item frequencies, so these window partitions stay small.
    histogram = count_by_key(with_frequency, ["owner", "popularity"], "items")
    owner_window = Window.partitionBy("owner")
    histogram = histogram.select(
        "owner",
        "popularity",
        F.sum("items").over(owner_window).alias("size"),
        F.sum("items")
        .over(owner_window.orderBy(F.desc("popularity")))
        .alias("remaining"),
    )
    shared_items = with_frequency.filter(F.col("popularity") > 1)
    return lookup_join(shared_items, histogram, ["owner", "popularity"]).drop(
        "popularity"
    )


def generate_candidate_pairs(shared_items: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that pass the filters; the set of `owner_a` is never the larger one.

    The filters depend only on `size` and `remaining`, so they are evaluated once per (`item`,
    `size`, `remaining`) group, and owners are paired only for the groups that pass. Large groups
    are sharded by owner hash to spread pair generation across tasks.
    """
    group_keys = ["item", "size", "remaining"]
    prefixes = shared_items.filter(F.col("remaining") > F.col("size") * threshold / 2)
    groups = prefixes.groupBy(*group_keys).agg(
        F.floor(F.sqrt(F.count("*"))).alias("shards")
    )
    min_overlap = F.ceil(
        (F.col("size_a") + F.col("size_b")) * threshold / (1 + threshold)
    )
    groups_a = groups.filter(
        F.col("remaining") > F.col("size") * threshold / (1 + threshold)
    )
    groups_b = _add_column_suffix(groups.drop("shards"), "_b")
    group_pairs = lookup_join(
        _add_column_suffix(groups_a, "_a"), groups_b, "item", "inner"
    ).filter(
        F.col("size_a").between(F.col("size_b") * threshold, F.col("size_b"))
        & (F.least("remaining_a", "remaining_b") * 2 > min_overlap)
    )
    owners_b = lookup_join(
        group_pairs, _add_column_suffix(prefixes, "_b"), groups_b.columns, "inner"
    )
    owners_b = owners_b.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    owners_a = lookup_join(prefixes, groups_a, group_keys, "inner").select(
        "owner", *group_keys, F.pmod(F.xxhash64("owner"), "shards").alias("shard")
    )
    join_keys = ["item", "size_a", "remaining_a", "shard"]
    pairs = fan_out_join(owners_b, _add_column_suffix(owners_a, "_a"), join_keys)
    is_ordered = (F.col("size_a") < F.col("size_b")) | (
        F.col("owner_a") < F.col("owner_b")
    )
    match_counts = count_by_key(
        pairs.filter(is_ordered), ["owner_a", "owner_b", "size_a", "size_b"], "n"
    )
    return match_counts.filter(F.col("n") * 2 >= min_overlap).drop("n")


def find_similar_sets(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of owners whose sets have a Jaccard `similarity` of at least `threshold`.

    `memberships` must contain distinct (`owner`, `item`) rows. In the result, `owner_a` sorts
    before `owner_b`, and `shared` is the intersection size, counted by probing the larger set
    with the items of the smaller so that no set is collected.
    """
    if not 0 < threshold <= 1:
        raise InvalidSettingError(
            "the similarity threshold must be above 0 and at most 1"
        )
    shared_items = materialize(find_shared_items(memberships))
    owner_items = shared_items.select("owner", "item")
    candidates = generate_candidate_pairs(shared_items, threshold * _TOLERANCE_FACTOR)
    probes = lookup_join(candidates, owner_items, {"owner": "owner_a"}, "inner")
    matches = lookup_join(
        probes, owner_items, {"owner": "owner_b", "item": "item"}, "left_semi"
    )
    overlaps = count_by_key(matches, candidates.columns, "shared")
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return overlaps.filter(similarity >= threshold).select(
        F.least("owner_a", "owner_b").alias("owner_a"),
        F.greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        similarity.alias("similarity"),
    )
