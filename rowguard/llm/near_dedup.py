"""Near-duplicate detection using min-max hash LSH, with candidates verified on full shingle sets.

Documents with identical shingle sets are collapsed into one node first, so exact duplicates add no
comparisons. Only texts that share an LSH band with another text are read a second time.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.llm.minmax_hash import MinMaxHash
from rowguard.llm.rows import join_decisions, deduplicate_by_group, row_key
from rowguard.llm.set_links import SimilarityLinker
from rowguard.operators.joins import hot_key_join, lookup_join, one_to_one_join
from rowguard.sources.scratch import materialize

THRESHOLD = 0.8
BLOCK_SIZE = 512


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, identified by its smallest `node`."""
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("rows"),
        )
    )


def _find_bucket_neighbours(sketches: DataFrame) -> DataFrame:
    """Pair each node with the smallest node (`pivot`) of every LSH bucket it shares."""
    banded = sketches.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    pivot = F.when(F.count("*") > 1, F.min("node")).alias("pivot")
    pivots = materialize(banded.groupBy("bucket").agg(pivot).dropna())
    pairs = hot_key_join(banded, pivots, "bucket", "inner").filter(
        F.col("node") != F.col("pivot")
    )
    return pairs.select("pivot", "node", "n_shingles").distinct()


def _get_candidate_texts(
    docs: DataFrame, sketches: DataFrame, neighbours: DataFrame
) -> DataFrame:
    candidates = neighbours.select(
        F.explode(F.array("pivot", "node")).alias("node")
    ).distinct()
    row_keys = materialize(sketches.join(candidates, "node").select("row_key", "node"))
    texts = join_decisions(docs.select("doc_id", "text"), row_keys, "inner").select(
        "node", "row.text"
    )
    return texts.dropDuplicates(["node"])


def _groups(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the `group`, its smallest id and its size for each shingle set with duplicates."""
    labelled = one_to_one_join(shingle_sets, components, "node")
    labelled = labelled.filter(F.col("component").isNotNull() | (F.col("rows") > 1))
    labelled = materialize(
        labelled.withColumn("group", F.coalesce("component", "node"))
    )
    group_stats = labelled.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.sum("rows").alias("component_size")
    )
    return lookup_join(labelled.select("set_digest", "group"), group_stats, "group")


def _verdicts(
    docs: DataFrame, hasher: MinMaxHash, threshold: float, block_size: int
) -> DataFrame:
    if not 0 < threshold <= 1 or block_size < 1:
        raise InvalidSettingError(
            "the threshold must be above 0 and at most 1, and blocks not empty"
        )
    sketch = hasher.sketch(F.col("text")).alias("sketch")
    # Materialize so that the generated node ids stay stable in later stages.
    sketches = materialize(
        docs.select("doc_id", row_key().alias("row_key"), sketch).select(
            "doc_id",
            "row_key",
            "sketch.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    shingle_sets = materialize(_deduplicate_shingle_sets(sketches))
    duplicate_nodes = materialize(
        sketches.select("node").join(shingle_sets, "node", "left_anti")
    )
    representatives = materialize(
        hot_key_join(sketches, duplicate_nodes, "node", "left_anti")
    )
    neighbours = materialize(_find_bucket_neighbours(representatives))
    texts = materialize(_get_candidate_texts(docs, representatives, neighbours))
    linker = SimilarityLinker(
        texts, hasher, Fraction(threshold).limit_denominator(10**6), block_size
    )
    groups = materialize(_groups(shingle_sets, linker.components(neighbours)))
    component_id = F.coalesce("component_id", "doc_id")
    return hot_key_join(sketches.drop("bands"), groups, "set_digest").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        "row_key",
        "group",
    )


def find_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    *,
    threshold: float = THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster the rows of `docs` (`doc_id`, `text`) into connected components of similar texts.

    Each text is split on ASCII whitespace, with A-Z lowercased, and converted to a set of shingles
    of `hasher.shingle_words` words; a shorter text is a single shingle. Two texts are linked if the
    Jaccard similarity of their sets is at least `threshold`. For thresholds below 0.8, use shorter
    or more bands. `block_size` limits how many sets a task compares at once and does not affect
    the result.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the component's smallest
    id), `kept` (whether `doc_id` equals `component_id`) and `component_size`.

    Null, empty and blank texts have no shingles and are never linked. Long texts are not truncated.
    Rows with a duplicate id are each compared on their own text, and duplicate rows get the same
    result. `component_id` is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns no rows.
    """
    return _verdicts(docs, hasher, threshold, block_size).drop("row_key", "group")


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    *,
    threshold: float = THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each component found by `find_near_duplicates`.

    All columns are preserved. Rows without words are never grouped and are always kept.
    """
    decisions = _verdicts(docs, hasher, threshold, block_size)
    return deduplicate_by_group(docs, decisions.filter(F.col("component_size") > 1))
