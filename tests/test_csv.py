"""Test parsing of CSV columns and files against Python's csv module."""

from __future__ import annotations

import csv
import io
from itertools import product
from random import Random

import pytest

from rowguard.errors import InvalidInputError
from rowguard.functions.csv_text import (
    ends_inside_quotes,
    continuation_ends_inside_quotes,
)
from rowguard.schemas import CLAIM_FILES, CLAIMS
from rowguard.session import with_fixed_file_splits
from rowguard.sources.claim_files import parse_claim_records, inspect_files
from rowguard.sources.csv_files import read_csv_table
from tests.support import (
    to_multiset,
    get_executed_plan,
    count_input_rows,
    session_settings,
    make_dataframe,
)

# Synthetic fragments that exercise CSV parser edge cases.
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    '\\"',
    *" \t\0\uffff#aé霧",
    "null",
]


def generate_edge_case_rows(
    seed: int, width: int, num_rows: int = 300
) -> list[list[str]]:
    rng = Random(seed)
    return [
        ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5))) for _ in range(width)]
        for _ in range(num_rows)
    ]


def to_csv_text(rows, line_end="\n", quoting=csv.QUOTE_ALL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def make_claim_files_df(spark, *texts):
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    return make_dataframe(spark, CLAIM_FILES, files)


def parse_with_spark(spark, text):
    records_df = parse_claim_records(make_claim_files_df(spark, text)).orderBy(
        "record_no"
    )
    return [list(row) for row in records_df.select(*CLAIMS.columns).collect()]


DIALECTS = [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]


@pytest.mark.parametrize(("line_end", "quoting"), DIALECTS)
def test_csv_column_round_trip(spark, line_end, quoting):
    rows = generate_edge_case_rows(1, len(CLAIMS.columns))
    assert (
        parse_with_spark(spark, to_csv_text([CLAIMS.columns, *rows], line_end, quoting))
        == rows
    )


def test_header_mapping_matches_dict_reader(spark):
    text = 'payer,x,claim_id,payer\n\na,b,c,d\r\na,b,c\n""\n \n,,5" pipe,,extra\n\n'
    expected = csv.DictReader(io.StringIO(text, newline=""))
    assert parse_with_spark(spark, text) == [
        [row.get(name) for name in CLAIMS.columns] for row in expected
    ]


def test_multi_megabyte_field_is_not_truncated(spark):
    long_text = 'say "hi",\n' * 300_000
    assert (
        parse_with_spark(spark, to_csv_text([["claim_id"], [long_text]]))[0][0]
        == long_text
    )


def test_malformed_quoting_does_not_affect_other_files(spark):
    files_df = make_claim_files_df(
        spark, 'claim_id\n"never closed\n' + '"a,' * 20_001, "claim_id\nC1\n"
    )
    assert parse_claim_records(files_df).filter("file_id = 1").first().claim_id == "C1"
    assert len(inspect_files(files_df).collect()) == 2


def test_inspect_files_reports_counts_and_status(spark):
    header = ",".join(CLAIMS.columns)
    files_df = make_claim_files_df(
        spark, "", header, f"{header}\n1,2\n{header}", "claim_id\n1", ""
    )
    assert to_multiset(inspect_files(files_df)) == to_multiset(
        [
            (0, 0, 0, "no_rows", 0),
            (1, 0, 0, "no_rows", 1),
            (2, 2, 1, "ok", 2),
            (3, 1, 0, "missing_columns", 3),
            (4, 0, 0, "no_rows", 0),
        ]
    )


@pytest.mark.parametrize(("line_end", "quoting"), DIALECTS)
def test_csv_file_round_trip(spark, tmp_path, line_end, quoting):
    rows = generate_edge_case_rows(2, 3)
    path = tmp_path / "table.csv"
    path.write_bytes(to_csv_text([["a", "b", "c"], *rows], line_end, quoting).encode())
    assert to_multiset(read_csv_table(spark, str(path))) == to_multiset(rows)


@pytest.fixture
def read_in_small_pieces(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        yield lambda path: read_csv_table(spark, str(path))


@pytest.mark.parametrize(("line_end", "quoting"), DIALECTS)
def test_reads_fields_spanning_file_splits(
    spark, read_in_small_pieces, tmp_path, line_end, quoting
):
    tables = [
        generate_edge_case_rows(3, 3),
        [["spans", "many\n\npieces" * 200, ""], ["a", "b", "c"]],
    ]
    for file_index, rows in enumerate(tables):
        text = to_csv_text([["a", "b", "c"], [], *rows], line_end, quoting)
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
    df = read_in_small_pieces(tmp_path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert "FileScan csv" not in get_executed_plan(df)
        assert to_multiset(df) == to_multiset(tables[0] + tables[1])


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        ('a,b\n"1,2\n', "never closed"),
        ("b,a\n1,2\n", "another header"),
    ],
)
def test_split_read_rejects_unclosed_quotes_and_mismatched_headers(
    read_in_small_pieces, tmp_path, second_file, complaint
):
    (tmp_path / "1.csv").write_text("a,b\n" + "1,2\n" * 20)
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match=complaint):
        read_in_small_pieces(tmp_path).collect()


def test_reads_files_without_multiline_fields(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text('a,b\r\n 1 ,"x, ""y"""\r\n,\r\n')
    df = read_csv_table(spark, str(path))
    assert to_multiset(df) == to_multiset([(" 1 ", 'x, "y"'), ("", "")])


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "does not exist"),
        ("", "no data rows"),
        ("a,b\n", "no data rows"),
        ("a,b\n\n\r\n\n", "no data rows"),
        ("a\n1", "lacks"),
        ('a,b,"c\nd"\n1,2,3', "line break in a column name"),
    ],
)
def test_rejects_invalid_files(spark, tmp_path, content, complaint):
    path = tmp_path / "table.csv"
    if content is not None:
        path.write_text(content)
    with pytest.raises(InvalidInputError, match=complaint):
        read_csv_table(spark, str(path), ["a", "b"])


def parse_with_python_csv(text: str) -> list[list[str]]:
    header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [(record + [""] * len(header))[: len(header)] for record in records]


def generate_irregular_csv(seed: int, num_rows: int) -> str:
    """Generate CSV with mixed line endings, stray quotes, blank lines and multiline fields."""
    rng = Random(seed)
    fields = [
        "",
        "a",
        "b",
        '5" pipe',
        '"x,"',
        '",y"',
        '""',
        '"\n"',
        '"1\r\n""2"",\n"',
        '"\n\n,"',
    ]
    records = (
        ",".join(rng.choices(fields, k=rng.randint(0, 3))) for _ in range(num_rows)
    )
    return "".join(record + rng.choice(["\n", "\r\n"]) for record in ("a,b", *records))


CSV_TEXTS_BY_FOLDER = {
    "plain": [
        "a,b\r\n1,2\n3,4\n5,6\r\n7,8",
        "a,b\n1,x@y\r\n",
        '\n\r\n"a",b\n5" x,1\n6" y,"2"\n',
        "",
    ],
    "tangled": [
        generate_irregular_csv(1, 3000),
        generate_irregular_csv(2, 40),
        "a,b\n" + '1,"2\n3"\n' * 900,
        "a,b\n",
    ],
}


@pytest.mark.parametrize("piece_bytes", ["1500", "128m"])
@pytest.mark.parametrize("folder", CSV_TEXTS_BY_FOLDER)
def test_matches_python_csv_regardless_of_split_size(
    spark, tmp_path, folder, piece_bytes
):
    for file_index, text in enumerate(CSV_TEXTS_BY_FOLDER[folder]):
        (tmp_path / f"{file_index}.csv").write_bytes(
            text.encode("utf-8-sig" if file_index == 1 else "utf-8")
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": piece_bytes}):
        df = read_csv_table(spark, str(tmp_path))
        assert to_multiset(df) == to_multiset(
            row
            for text in CSV_TEXTS_BY_FOLDER[folder]
            if text
            for row in parse_with_python_csv(text)
        )
        assert ("Exchange" in get_executed_plan(df)) == (folder == "tangled")


def test_record_reassembly_does_not_materialize_all_lines(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("a,b\n" + "1,2\n" * 3000 + '3,"4\n5"\n')
    input_files = set(read_csv_table(spark, str(path)).inputFiles())
    assert path.as_uri() in input_files
    assert spark.read.parquet(*input_files - {path.as_uri()}).count() == 2


@pytest.mark.parametrize(
    "later",
    [
        {"spark.sql.leafNodeDefaultParallelism": "37"},
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.autoBroadcastJoinThreshold": "500",
        },
    ],
)
def test_records_stay_intact_when_split_config_changes(spark, tmp_path, later):
    text = (
        generate_irregular_csv(3, 200)
        + ",\n1,2\n1,2\n" * 900
        + generate_irregular_csv(4, 200)
    )
    (tmp_path / "table.csv").write_bytes(text.encode())
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        df = read_csv_table(spark, str(tmp_path))
        assert df.sparkSession is spark
        with session_settings(spark, later):
            assert to_multiset(df) == to_multiset(parse_with_python_csv(text))


def test_fixed_file_splits_pin_parallelism_without_mutating_session(spark):
    config_key = "spark.sql.leafNodeDefaultParallelism"
    pinned_session = with_fixed_file_splits(spark)
    assert (
        int(pinned_session.conf.get(config_key))
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(config_key, None) is None


def test_validates_file_and_finds_record_boundaries_in_one_scan(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("a,b\n" + '"1","2"\n' * 3000 + '3,"4\n5"\n')
    assert (
        3000 < count_input_rows(spark, lambda: read_csv_table(spark, str(path))) < 3100
    )


def test_preserves_blank_duplicate_and_header_like_rows_alongside_empty_files(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text("a,b\n")
    (tmp_path / "2.csv").write_text("\n" * 600 + 'a,b\n,\n""\n1,2\n1,2\na,b\n')
    (tmp_path / "3.csv").write_text("\n\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_csv_table(spark, str(tmp_path))
    assert to_multiset(df) == to_multiset(
        [("", ""), ("", ""), ("1", "2"), ("1", "2"), ("a", "b")]
    )


def test_quote_state_matches_python_csv_for_all_short_lines(spark):
    def has_unclosed_quote(text: str) -> bool:
        return list(csv.reader([f"{text}\n", "next"]))[-1] != ["next"]

    texts = [
        "".join(chars) for length in range(7) for chars in product('",a', repeat=length)
    ]
    lines_df = make_dataframe(spark, "line string", zip(texts))
    actual_df = lines_df.select(
        "line",
        ends_inside_quotes(lines_df.line),
        continuation_ends_inside_quotes(lines_df.line),
    )
    assert to_multiset(actual_df) == to_multiset(
        (text, has_unclosed_quote(text), has_unclosed_quote(f'"{text}'))
        for text in texts
    )
