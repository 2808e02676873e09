"""Utilities for Parquet folders on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rowguard.concurrency import run_concurrently
from rowguard.errors import InvalidSettingError
from rowguard.functions.text import as_column

# Name prefixes of the entries that Spark and its committers create in an output folder.
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "__magic",
    ".spark-",
)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def writer_with_success_marker(rows: DataFrame, marks: bool = True) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` only if `marks`, overriding the session config."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", marks)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Add a ``_SUCCESS`` marker to a folder that was written without one."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/_SUCCESS")
    fs.create(marker_path).close()


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if `folder` contains anything but the output of a completed or interrupted write."""
    for name in list_folder(spark, folder):
        if not name.startswith(_SPARK_OUTPUT_PREFIXES) and "=" not in name:
            raise InvalidSettingError(
                f"{folder} holds {name!r}, which no job wrote; not replacing it"
            )


def require_not_input(rows: DataFrame, folder: str) -> None:
    """Raise if `rows` reads from `folder`, since an overwrite would clear it before the read."""
    spark = rows.sparkSession
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    # Fetch the paths as one string, because DataFrame.inputFiles makes one JVM call per file.
    input_files = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(
        rows._jdf.inputFiles()
    )
    uri = fs.makeQualified(hadoop_path).toUri()
    if f"//{uri.getRawAuthority() or ''}{uri.getRawPath()}/" in input_files:
        raise InvalidSettingError(
            f"{folder} holds input of the job that would replace it"
        )


def write_folder(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `folder` with `rows` and return a DataFrame that reads the written files."""
    spark = rows.sparkSession
    if exists(spark, folder):
        require_replaceable(spark, folder)
        require_not_input(rows, folder)
    writer = (
        writer_with_success_marker(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*partition_by).parquet(folder)
    return (
        spark.read.schema(rows.schema)
        .parquet(folder)
        .select(*map(as_column, rows.columns))
    )


def write_folders(parent: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<parent>/<name>`` and return the reloaded DataFrames."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_folder, df, f"{parent}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))
