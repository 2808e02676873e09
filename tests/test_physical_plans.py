"""Test the physical plan properties needed to scale to large tables."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowguard.governance.sql import register_access_function
from rowguard.operators.access import RowFilter, visible_rows
from rowguard.operators.joins import (
    hot_key_join,
    lookup_join,
    one_to_one_join,
    prefilter_by_lookup,
)
from rowguard.operators.rows import count_by_key
from rowguard.plans import models, reads, spending
from rowguard.sources.scratch import materialize
from rowguard.streaming.claims import VisibleClaimsJob
from tests.support import (
    to_multiset,
    column,
    get_executed_plan,
    session_settings,
    make_dataframe,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Spark size thresholds, scaled down to match the test data.
SMALL_SCALE_SPARK_CONF = {
    BROADCAST_THRESHOLD_KEY: "20k",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture(scope="module")
def skewed_claims(spark):
    """Return claims where one patient has a third of the rows and all others have one row each."""
    id_str = F.col("id").cast("string")
    patient_id = (
        F.when(F.col("id") % 3 == 0, "walk-in").otherwise(id_str).alias("patient_id")
    )
    return materialize(
        spark.range(90_000, numPartitions=8).select(patient_id, F.md5(id_str))
    )


@pytest.fixture(scope="module")
def large_crosswalk(spark):
    """Return a crosswalk with three exclusions for one user and nearly 30,000 for another."""
    crosswalk_df = spark.range(30_000).select(
        F.when(F.col("id") < 3, "few").otherwise("many").alias("staff_email"),
        F.col("id").cast("string").alias("patient_id"),
        F.lit("1").alias("is_excluded"),
    )
    return materialize(crosswalk_df)


def test_few_exclusions_in_large_crosswalk_use_broadcast_anti_join(
    spark, skewed_claims, large_crosswalk
):
    with session_settings(spark, SMALL_SCALE_SPARK_CONF):
        plan = get_executed_plan(visible_rows(skewed_claims, large_crosswalk, "few"))
    assert re.search("BroadcastHashJoin.*LeftAnti", plan)
    assert "hashpartitioning" not in plan


def test_sql_access_function_avoids_table_shuffle(
    spark, skewed_claims, large_crosswalk
):
    with session_settings(spark, SMALL_SCALE_SPARK_CONF):
        large_crosswalk.createOrReplaceTempView("large_crosswalk")
        register_access_function(spark, "large_crosswalk", "few", "may_see")
        visible_df = skewed_claims.filter("may_see(patient_id)")
        plan = get_executed_plan(visible_df)
        rows_per_task = column(
            visible_df.select(F.spark_partition_id().alias("task")), "task"
        )
    assert rows_per_task.total() == 90_000 - 2
    assert "BroadcastHashJoin" in plan
    assert "Exchange" not in plan.partition("BroadcastQueryStage")[0]


def test_multi_column_filter_adds_no_extra_scans(spark, skewed_claims, large_crosswalk):
    claims_df = skewed_claims.withColumn("payer_id", F.reverse("patient_id"))
    with session_settings(spark, SMALL_SCALE_SPARK_CONF):
        row_filter = RowFilter.for_user(large_crosswalk, "many")
        single_filter_df = row_filter.visible(claims_df, "patient_id")
        multi_filter_df = row_filter.visible(claims_df, "patient_id", "payer_id")
        scan_counts = [
            len(re.findall("FileScan.*md5", get_executed_plan(df)))
            for df in (single_filter_df, multi_filter_df)
        ]
        assert to_multiset(multi_filter_df) == to_multiset(
            row_filter.visible(single_filter_df, "payer_id")
        )
    assert scan_counts == [2, 2]


@pytest.mark.parametrize("user", ["few", "many"])
def test_read_does_not_write_scratch_tables(
    spark, skewed_claims, large_crosswalk, user
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    with session_settings(spark, SMALL_SCALE_SPARK_CONF):
        visible_rows(skewed_claims, large_crosswalk, user).count()
    assert paths_before and set(checkpoint_dir.glob("*/*")) == paths_before


def test_copartitioned_aggregates_join_without_extra_shuffle(spark, skewed_claims):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        counts_df = count_by_key(skewed_claims, "patient_id", "n")
        patient_subset_df = (
            skewed_claims.select("patient_id").filter("patient_id < '2'").distinct()
        )
        plan = get_executed_plan(
            one_to_one_join(
                counts_df, patient_subset_df.withColumn("m", F.lit(1)), "patient_id"
            )
        )
    assert plan.count("Exchange hashpartitioning") == 2


def test_hot_key_is_spread_across_tasks_with_many_exclusions(
    spark, skewed_claims, large_crosswalk
):
    patient_ids_df = skewed_claims.select("patient_id")
    with session_settings(
        spark, {**SMALL_SCALE_SPARK_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        visible_df = visible_rows(patient_ids_df, large_crosswalk, "many")
        rows_per_task = column(
            visible_df.select(F.spark_partition_id().alias("task")), "task"
        )
        assert "SortMergeJoin" in get_executed_plan(visible_df)
    assert rows_per_task.total() == 90_000 - sum(n % 3 != 0 for n in range(3, 30_000))
    assert max(rows_per_task.values()) < 30_000 / 3


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_key_join_matches_standard_join(spark, how):
    hot_key_rows = [("found", 1), ("absent", 1), (None, 1), ("found", None)] * 50
    df = make_dataframe(
        spark, "a string, b int", [*hot_key_rows, *(("found", n) for n in range(300))]
    )
    keys = [(None, 1), *(("found", n) for n in range(1, 100))]
    lookup_df = make_dataframe(
        spark, "a string, b bigint, c int", [(*key, 7) for key in keys]
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        joined_df = hot_key_join(df, lookup_df, ["a", "b"], how)
        assert "Union" in get_executed_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, ["a", "b"], how))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["16", "4k"], ids=["full screen", "sparse screen"])
def test_prefiltered_join_matches_standard_join(spark, how, limit):
    row_id = F.col("id")
    join_key = (
        F.when(row_id % 7 == 0, None)
        .when(row_id % 3 == 0, row_id % 2)
        .otherwise(row_id)
    )
    df = materialize(
        spark.range(20_000).select(join_key.cast("int").alias("key"), "id")
    )
    lookup_df = materialize(
        spark.range(0, 40_000, 20).select(row_id.alias("key"), -row_id)
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        joined_df = hot_key_join(df, lookup_df, "key", how)
        assert "_word" in get_executed_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


def test_shuffles_only_exclusion_candidates_above_broadcast_threshold(
    spark, large_crosswalk
):
    single_partition_df = spark.range(300_000, numPartitions=1).selectExpr(
        "string(id) AS patient_id"
    )
    with session_settings(
        spark, {**SMALL_SCALE_SPARK_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        visible_df = visible_rows(
            materialize(single_partition_df), large_crosswalk, "many"
        )
        rows_per_task = column(
            visible_df.select(F.spark_partition_id().alias("task")), "task"
        )
        assert "SortMergeJoin" in get_executed_plan(visible_df)
    assert rows_per_task.total() == 300_000 - 29_997
    assert max(rows_per_task.values()) > rows_per_task.total() * 2 / 3


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, skewed_claims, how):
    with session_settings(
        spark, {**SMALL_SCALE_SPARK_CONF, BROADCAST_THRESHOLD_KEY: "-1"}
    ):
        counts_df = count_by_key(skewed_claims, "patient_id", "n")
        joined_df = lookup_join(skewed_claims, counts_df, "patient_id", how)
        plan = get_executed_plan(
            joined_df.groupBy("patient_id").agg(F.max(F.hash("*")))
        )
    assert "skew=true" in plan


def test_lookup_pushes_predicates_down_to_both_scans(spark, clinic_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reads.protected_lookup(spark, clinic_dir))
    assert plan.count("In(patient_id, [P0003,P0007])") == 2
    assert "EqualTo(staff_email,staff2@example.test)" in plan


def test_protected_count_reads_only_subject_column(spark, clinic_dir):
    plan = get_executed_plan(reads.protected_count(spark, clinic_dir))
    assert "ReadSchema: struct<patient_id:string>" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "plan", [spending.protected_top_patients, models.missing_link_suggestions]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, clinic_dir, plan):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(plan(spark, clinic_dir))
    )


def test_stream_spreads_hot_key_duplicates_across_tasks(
    spark, large_crosswalk, tmp_path
):
    patient_id = F.when(F.col("id") % 3 == 0, "walk-in").otherwise(
        F.col("id").cast("string")
    )
    claims_df = spark.range(90_000, numPartitions=8).select(
        patient_id.alias("patient_id")
    )
    claims_df.write.parquet(input_dir := str(tmp_path / "arrivals"))
    stream_df = spark.readStream.schema(claims_df.schema).parquet(input_dir)
    with session_settings(
        spark, {**SMALL_SCALE_SPARK_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        visible_df = VisibleClaimsJob(
            stream_df, large_crosswalk, "many", str(tmp_path / "job")
        ).catch_up()
    assert to_multiset(visible_df) == to_multiset(
        visible_rows(claims_df, large_crosswalk, "many")
    )
    hot_key_df = visible_df.filter(F.col("patient_id") == "walk-in")
    assert (
        max(
            column(
                hot_key_df.select(F.input_file_name().alias("file")), "file"
            ).values()
        )
        < 15_000
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    with session_settings(spark, SMALL_SCALE_SPARK_CONF):
        candidate_counts = column(
            prefilter_by_lookup(spark.range(9000), spark.range(0, 9000, 3), "id"), "id"
        )
    assert (
        all(candidate_counts[key] == 1 for key in range(0, 9000, 3))
        and len(candidate_counts) < 3300
    )
