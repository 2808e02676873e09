"""Tests for folder writes, versioned tables, catalog tables and scratch storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rowguard import Warehouse
from rowguard.errors import InvalidSettingError, InvalidInputError
from rowguard.sources.folders import write_folder
from rowguard.sources.scratch import materialize, get_scratch_root
from rowguard.sources.versioned import VersionedTable
from tests.support import to_multiset, column, session_settings


def with_injected_failure(df):
    return df.filter(F.raise_error("made-up failure").isNull())


def test_write_folder_removes_stale_partitions(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for month in ("2024-01", "2024-02"):
            df = spark.range(1).select(F.lit(month).alias("month"), "id")
            stored_df = write_folder(df, str(tmp_path), ["month"])
    assert to_multiset(stored_df) == to_multiset([("2024-02", 0)])


def test_write_folder_rejects_target_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(InvalidSettingError, match="notes.txt"):
        write_folder(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_folder_rejects_existing_output_with_unrelated_files(spark, tmp_path):
    stored_df = write_folder(spark.range(3), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(InvalidSettingError, match="notes.txt"):
        write_folder(spark.range(1), str(tmp_path))
    assert stored_df.count() == 3


def test_write_folder_rejects_overwriting_its_source(spark, tmp_path):
    stored_df = write_folder(spark.range(3), str(tmp_path))
    with pytest.raises(InvalidSettingError, match="input"):
        write_folder(stored_df.filter("id > 0"), str(tmp_path))
    assert stored_df.count() == 3


def test_versioned_table_supports_self_overwrite_and_survives_failed_write(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    for _ in range(2):
        table.write(table.read().union(spark.range(1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(with_injected_failure(table.read()))
    assert column(table.read(), "id") == {0: 2}


def test_versioned_table_is_readable_with_success_markers_disabled(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.write(spark.range(1))
    assert table.read().count() == 1


@pytest.fixture
def warehouse(spark, tmp_path, schema_name):
    return Warehouse(spark, "spark_catalog", schema_name, str(tmp_path / "with space"))


def test_overwrite_replaces_data_and_schema_without_affecting_copy(spark, warehouse):
    warehouse.overwrite("base", spark.range(2))
    warehouse.copy("base", "snapshot")
    warehouse.overwrite("base", spark.range(1).select(F.lit("x").alias("name")))
    assert warehouse.read("base").columns == ["name"]
    assert to_multiset(
        spark.table(f"spark_catalog.{warehouse.schema}.base")
    ) == to_multiset([("x",)])
    assert to_multiset(warehouse.read("snapshot")) == to_multiset([(0,), (1,)])


def test_failed_overwrite_leaves_table_unchanged(spark, warehouse):
    warehouse.overwrite("links", spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.overwrite("links", with_injected_failure(warehouse.read("links")))
    warehouse.overwrite("links", warehouse.read("links").filter("id = 1"))
    assert to_multiset(warehouse.read("links")) == to_multiset([(1,)])


def test_overwrite_all_commits_only_if_all_writes_succeed(spark, warehouse):
    warehouse.overwrite_all({"first": spark.range(1), "second": spark.range(2)})
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.overwrite_all(
            {"first": spark.range(5), "second": with_injected_failure(spark.range(5))}
        )
    for name, expected_count in (("first", 1), ("second", 2)):
        assert (
            warehouse.read(name).count()
            == spark.table(warehouse.qualified(name)).count()
            == expected_count
        )


def test_attached_files_are_preserved_when_table_is_replaced(
    spark, warehouse, tmp_path
):
    source_dfs = [spark.range(1), spark.range(2), spark.range(3).toDF("other")]
    stored_dfs = [
        write_folder(df, f"{tmp_path}/{i}") for i, df in enumerate(source_dfs)
    ]
    for index, df in enumerate(source_dfs):
        warehouse.attach("links", f"{tmp_path}/{index}")
        assert to_multiset(warehouse.read("links").select(*df.columns)) == to_multiset(
            df
        )
    warehouse.overwrite("links", spark.range(4))
    assert [df.count() for df in (*stored_dfs, warehouse.read("links"))] == [1, 2, 3, 4]
    warehouse.attach("links", f"{tmp_path}/0")
    assert warehouse.read("links").count() == 1


def test_attach_and_overwrite_reject_managed_tables(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.qualified("managed"))
    with pytest.raises(InvalidSettingError, match="managed table"):
        warehouse.attach("managed", materialize(spark.range(1)).inputFiles()[0])
    with pytest.raises(InvalidSettingError, match="managed table"):
        warehouse.overwrite("managed", spark.range(1))
    assert warehouse.read("managed").count() == 2


def test_copy_rejects_same_source_and_target(spark, warehouse):
    warehouse.overwrite("links", spark.range(2))
    with pytest.raises(InvalidSettingError, match="input"):
        warehouse.copy("links", "links")
    assert warehouse.read("links").count() == 2


def test_read_recovers_tables_dropped_from_catalog(spark, warehouse, tmp_path):
    warehouse.overwrite("plain", spark.range(1))
    for size in (5, 2):
        warehouse.overwrite("versioned", spark.range(size))
    spark.sql(f"DROP TABLE {warehouse.qualified('plain')}")
    spark.sql(f"DROP TABLE {warehouse.qualified('versioned')}")
    assert [warehouse.read(name).count() for name in ("plain", "versioned")] == [1, 2]
    assert [path.name for path in tmp_path.iterdir()] == ["with space"]
    with pytest.raises(InvalidInputError):
        warehouse.read("absent")


def test_read_reflects_writes_from_another_session(spark, warehouse):
    other_warehouse = Warehouse(spark.newSession(), "spark_catalog", warehouse.schema)
    for size in (1, 2):
        other_warehouse.overwrite("versioned", other_warehouse.spark.range(size))
        other_warehouse.overwrite("plain", other_warehouse.spark.range(size))
        assert [warehouse.read(name).count() for name in ("versioned", "plain")] == [
            size,
            size,
        ]


def test_read_uses_latest_version_when_catalog_is_stale(spark, warehouse):
    warehouse.overwrite("links", spark.range(1))
    write_folder(spark.range(2), f"{warehouse.location}/links/v1")
    assert warehouse.read("links").count() == 2


def test_conflicting_schema_location_is_rejected(spark, warehouse, tmp_path):
    with pytest.raises(InvalidSettingError, match="already"):
        Warehouse(spark, "spark_catalog", warehouse.schema, str(tmp_path / "elsewhere"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettingError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
