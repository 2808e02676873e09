"""Parallel reader for CSV files with a header. All columns are read as strings.

Spark's built-in reader processes a multiline CSV file in a single task and assumes consistent line
endings. This reader scans files of any size as lines, then shuffles and reassembles only the blocks
of lines that contain a header or part of a multiline record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowguard.errors import InvalidInputError
from rowguard.functions.csv_text import (
    split_csv_records,
    parse_csv_values,
    ends_inside_quotes,
    continuation_ends_inside_quotes,
)
from rowguard.operators.joins import hot_key_join
from rowguard.session import with_fixed_file_splits
from rowguard.sources.folders import exists
from rowguard.sources.literals import no_rows
from rowguard.sources.scratch import materialize

_SPLIT_KEY = ("file", "piece_start")
_BLOCK_KEY = (*_SPLIT_KEY, "block")
_BLOCK_BITS = 8


def read_csv_table(
    spark: SparkSession, path: str, needed_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a UTF-8 CSV file, or a folder of such files with identical headers.

    An unquoted LF or CRLF ends a record, and empty lines are skipped. A quote is special only at
    the start of a field. All columns are untrimmed strings, and empty or missing fields are ``''``.
    Input with no data rows or with an unclosed quote raises `InvalidInputError`.
    The result reads the source files lazily, so they must not change while it is in use.
    """
    if not exists(spark, path):
        raise InvalidInputError(f"{path} does not exist")
    lines = _read_lines(spark, path)
    first_split = lines.filter((F.col("piece_start") == 0) & _is_non_empty_line())
    header = first_split.select(
        parse_csv_values(_line_to_record()), ends_inside_quotes(F.col("line"))
    ).first()
    if header is None:
        raise InvalidInputError(f"{path} has no data rows")
    columns, has_open_quote = header
    if has_open_quote:
        raise InvalidInputError(f"{path} has a line break in a column name")
    summary = materialize(_summarise_lines(lines, columns))
    can_skip_reassembly = _validate_files(summary, path)
    if missing_cols := [name for name in needed_columns if name not in columns]:
        raise InvalidInputError(f"{path} lacks the columns {', '.join(missing_cols)}")
    if can_skip_reassembly:
        records = lines.filter(_is_non_empty_line() & ~_matches_header(columns)).select(
            _line_to_record()
        )
    else:
        records = _reassemble_records(lines, summary)
    parsed = records.select(
        F.explode(F.array(parse_csv_values(F.col("record")))).alias("values")
    )
    column_indexes = {name: index for index, name in enumerate(columns)}
    return parsed.select(
        *(
            F.coalesce(F.get("values", index), F.lit("")).alias(name)
            for name, index in column_indexes.items()
        )
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files as lines, with positions that are stable across scans."""
    lines = _placed(with_fixed_file_splits(spark).read.text(path, lineSep="\n"))
    # A union inherits its left input's session, so only the scan uses the fixed-split settings.
    return no_rows(spark, lines.schema.toDDL()).union(lines)


def _placed(lines: DataFrame) -> DataFrame:
    """Annotate each line with the file split it starts in and its `order` and `block` within it."""
    indexed_lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece_start"),
        F.monotonically_increasing_id().alias("order"),
        F.col("value").alias("line"),
    )
    return indexed_lines.withColumn("block", F.shiftright("order", _BLOCK_BITS))


def _is_non_empty_line() -> Column:
    return ~F.col("line").isin("", "\r")


def _line_to_record() -> Column:
    line = F.col("line")
    without_cr = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
    return without_cr.otherwise(line).alias("record")


def _matches_header(columns: list[str]) -> Column:
    contains_last_column = F.col("line").contains(columns[-1].partition('"')[0])
    return contains_last_column & (
        parse_csv_values(_line_to_record()) == F.lit(columns)
    )


def _first_position_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("order")))


def _summarise_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Compute the statistics needed to validate files and find record boundaries in one scan.

    Each `opening` line (one that would leave a quote open) gets its own row. The remaining lines
    are aggregated into one row per block.
    """
    line, order = F.col("line"), F.col("order")
    flags = {
        "is_filled": _is_non_empty_line(),
        "is_like_header": _is_non_empty_line() & _matches_header(columns),
        "opens": ends_inside_quotes(line),
        "stays": continuation_ends_inside_quotes(line),
    }
    is_non_empty, matches_header, opens_quote, stays_quoted = map(F.col, flags)
    groups = lines.withColumns(flags).groupBy(
        *_BLOCK_KEY, F.when(opens_quote, order).alias("opening")
    )
    return groups.agg(
        F.count_if(is_non_empty).alias("lines"),
        F.count_if(matches_header | opens_quote).alias("special"),
        _first_position_where(is_non_empty).alias("first_filled"),
        _first_position_where(matches_header).alias("first_like_header"),
        _first_position_where(~stays_quoted).alias("first_closing"),
        F.max(F.when(~stays_quoted, order)).alias("last_closing"),
    )


def _validate_files(summary: DataFrame, path: str) -> bool:
    """Check that all file headers match and that the input has data rows.

    Returns True if there are no multiline records and no data line matches the header.
    """
    splits = (
        summary.filter(F.col("lines") > 0)
        .groupBy(*_SPLIT_KEY)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("special").alias("special"),
            F.min("first_like_header")
            .eqNullSafe(F.min("first_filled"))
            .alias("has_header"),
        )
    )
    files = splits.groupBy("file").agg(
        (F.sum("lines") > 1).alias("has_rows"),
        (F.sum("special") == 1).alias("is_plain"),
        F.min_by("has_header", "piece_start").alias("has_header"),
    )
    mismatched_file = F.when(~F.col("has_header"), F.col("file"))
    # Checking the worst file is enough: one with a valid header that fails `is_plain` has rows.
    worst = files.orderBy(
        mismatched_file.asc_nulls_last(), "is_plain", F.desc("has_rows")
    ).first()
    if not worst.has_header:
        raise InvalidInputError(f"{worst.file} has another header")
    if not worst.has_rows:
        raise InvalidInputError(f"{path} has no data rows")
    return worst.is_plain


def _find_blocks_to_reassemble(summary: DataFrame) -> DataFrame:
    """Return the blocks that contain a header or part of a multiline record.

    Whether a given line or block ends inside quotes depends only on its initial quote state. Both
    possible end states are computed per block, then a short scan over blocks picks the actual one.
    """
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    # A line that closes a quote and opens none always ends unquoted, so only the last one matters.
    transitions = F.collect_list(
        F.struct(
            F.coalesce("opening", "last_closing").alias("order"),
            F.isnotnull("opening").alias("opens"),
            F.isnull("last_closing").alias("stays"),
        )
    )

    def compute_end_state(starts_in_quotes: bool) -> Column:
        def apply_transition(in_quotes: Column, transition: Column) -> Column:
            return F.when(in_quotes, transition["stays"]).otherwise(transition["opens"])

        return F.aggregate(
            F.sort_array(transitions), F.lit(starts_in_quotes), apply_transition
        )

    blocks = summary.groupBy(*_BLOCK_KEY).agg(
        compute_end_state(False).alias("opens"),
        compute_end_state(True).alias("stays"),
        (F.count("opening") > 0).alias("has_opening"),
        F.min("first_closing").alias("first_closing"),
        F.min("first_filled").alias("first_filled"),
    )
    window = Window.partitionBy("file").orderBy("piece_start", "block")
    # A block resets, preserves or toggles the quote state, so the last reset and the parity of the
    # toggles since then determine the current state.
    is_toggled = F.count_if(opens_quote & ~stays_quoted).over(window) % 2 == 1
    last_reset = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != F.col("swapped")),
        ignorenulls=True,
    ).over(window)
    starts_record = ~F.col("begins_inside") | F.col("first_closing").isNotNull()
    is_first_non_empty = F.count("first_filled").over(window) == 1
    states = (
        blocks.withColumn("swapped", is_toggled)
        .withColumn(
            "ends_inside", F.coalesce(last_reset, F.lit(False)) != F.col("swapped")
        )
        .withColumn("begins_inside", F.lag("ends_inside", default=False).over(window))
        .withColumn("header", F.when(is_first_non_empty, F.col("first_filled")))
        .withColumn("stretch", F.count_if(starts_record).over(window))
        .withColumn(
            "is_unclosed", F.col("ends_inside") & F.lead("block").over(window).isNull()
        )
    )
    return states.filter(
        F.col("begins_inside") | F.col("has_opening") | F.col("header").isNotNull()
    )


def _reassemble_records(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the data records, reassembling those that span multiple lines.

    A `stretch` is the segment from one block's first record boundary to the next block's.
    """
    line, order = F.col("line"), F.col("order")
    blocks_to_reassemble = materialize(_find_blocks_to_reassemble(summary))
    if unclosed := blocks_to_reassemble.filter("is_unclosed").first():
        raise InvalidInputError(f"{unclosed.file} has a quote that is never closed")
    standalone_lines = hot_key_join(
        lines, blocks_to_reassemble, _BLOCK_KEY, "left_anti"
    )
    single_line_records = standalone_lines.filter(_is_non_empty_line()).select(
        _line_to_record()
    )
    is_continuation = F.col("begins_inside") & (order <= F.col("first_closing"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("piece_start", order, line)))[
        "line"
    ]
    segments = (
        hot_key_join(lines, blocks_to_reassemble, _BLOCK_KEY, "inner")
        .filter(~order.eqNullSafe(F.col("header")))
        .groupBy("file", F.col("stretch") - F.when(is_continuation, 1).otherwise(0))
        .agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text"))
    )
    return single_line_records.union(
        segments.select(F.explode(split_csv_records("text")))
    )
