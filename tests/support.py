"""Helpers for building test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowguard.schemas import Table


def make_arrow_table(ddl: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings; omitted trailing values or keys become null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, schema: Table | str, rows: Iterable
) -> DataFrame:
    ddl = schema.ddl if isinstance(schema, Table) else schema
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def append_table_file(data_dir: Path, table: Table, rows: Iterable) -> None:
    """Append rows to a table's directory as a new Parquet part file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(table.ddl, rows), table_dir / f"part-{part_number}.parquet"
    )


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def column(df: DataFrame, name: str) -> Counter:
    return Counter(value for (value,) in df.select(name).collect())


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(data_dir: str | Path, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same columns and rows as the DuckDB query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(statement)
        expected_columns = relation.columns
        expected = to_multiset(relation.fetchall())
    assert df.columns == expected_columns
    actual = to_multiset(df)
    missing = expected - actual
    unexpected = actual - expected
    assert not missing and not unexpected, (
        f"{missing.total()} missing, such as {list(missing)[:3]}; "
        f"{unexpected.total()} unexpected, such as {list(unexpected)[:3]}"
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of input records read by its Spark stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
