"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

No data is stored only on an executor, so losing one only requires retrying its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowguard.concurrency import run_concurrently
from rowguard.errors import InvalidSettingError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise InvalidSettingError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowguard-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    """Return the folder for all of this application's scratch data, to clean up after it exits."""
    return f"{get_scratch_root(spark)}/rowguard-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def get_reusable_path(
    spark: SparkSession, purpose: str, *key: str, parent: str | None = None
) -> str:
    """Return a deterministic path for `key`, under `parent` or this application's folder."""
    name = f"{purpose}-{uuid.uuid5(uuid.NAMESPACE_URL, repr(key)).hex}"
    return f"{parent or _get_application_folder(spark)}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage.

    Writes Parquet instead of calling ``checkpoint()`` so that the planner sees the actual size. A
    checkpoint inherits its plan's size estimate, which multiplies with each join in a loop.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(materialize, df) for df in tables)
    )
