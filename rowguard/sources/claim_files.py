"""Parse and inspect claim files, where each input row contains an entire CSV file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.csv_text import split_csv_fields, split_csv_records, unquoted
from rowguard.operators.joins import lookup_join
from rowguard.schemas import CLAIMS


def _with_header(files: DataFrame) -> DataFrame:
    """Add `lines` (all records in the file) and `header` (column names from the first record)."""
    with_lines = files.withColumn("lines", split_csv_records("csv_text"))
    return with_lines.withColumn(
        "header", F.transform(split_csv_fields(F.get("lines", 0)), unquoted)
    )


def _header_index(name: str) -> Column:
    """Return the zero-based index of the last `name` in the header, or null if it is missing."""
    reverse_position = F.array_position(F.reverse("header"), name)
    return F.when(reverse_position > 0, F.size("header") - reverse_position).cast("int")


def parse_claim_records(files: DataFrame) -> DataFrame:
    """Return one row per data record: `file_id`, `sent_at`, `record_no` and string claim columns.

    Columns are resolved by header name. A column missing from the header or from a short record
    is null, and extra fields are ignored. There is no shuffle, so `files` may be a streaming
    DataFrame.
    """
    positions = F.struct(*(_header_index(name).alias(name) for name in CLAIMS.columns))
    lines = (
        _with_header(files)
        .select("file_id", "sent_at", "lines", positions.alias("positions"))
        .select("*", F.posexplode_outer("lines").alias("record_no", "line"))
    )
    # Wrap the split in a generator so it is evaluated once. With a plain column, the optimizer
    # would inline it into every downstream filter on a claim column.
    fields = F.explode(F.array(split_csv_fields("line")))
    records = lines.filter(F.col("record_no") > 0).withColumn("fields", fields)
    return records.select(
        "file_id",
        "sent_at",
        F.col("record_no").cast("bigint"),
        *(
            unquoted(F.get("fields", f"positions.{name}")).alias(name)
            for name in CLAIMS.columns
        ),
    )


def files_without_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the files that have no rows in `records`."""
    file_metadata = files.select("file_id", "file_name", "sent_at")
    first_records = records.filter(F.col("record_no") == 1).select("file_id")
    return lookup_join(file_metadata, first_records, "file_id", "left_anti")


def inspect_files(files: DataFrame) -> DataFrame:
    """Return each file's record counts, validation status and lowest file ID with equal content.

    Duplicate files are detected by SHA-256 digest, so no file content is shuffled.
    """
    num_records = F.greatest(F.size("lines") - 1, F.lit(0))
    ragged = F.filter(
        "lines", lambda line: F.size(split_csv_fields(line)) != F.size("header")
    )
    missing_cols = F.array_except(F.lit(CLAIMS.columns), "header")
    status = F.when(num_records == 0, "no_rows").when(
        F.size(missing_cols) > 0, "missing_columns"
    )
    hashed_files = files.withColumn("digest", F.sha2("csv_text", 256))
    file_stats = _with_header(hashed_files).select(
        "file_id",
        num_records.cast("bigint").alias("records"),
        F.size(ragged).cast("bigint").alias("ragged_records"),
        status.otherwise("ok").alias("status"),
        "digest",
    )
    first_file_ids = hashed_files.groupBy("digest").agg(
        F.min("file_id").alias("first_file_id")
    )
    return lookup_join(file_stats, first_file_ids, "digest").drop("digest")
