"""Test that reading a single CSV file in parallel matches a sequential read. All rows are synthetic."""

import csv
import io
import random
from contextlib import nullcontext
from dataclasses import replace

import pyarrow as pa
import pyarrow.csv
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paygauge.cli import main
from paygauge.operators.cleaning import Cleaner
from paygauge.plans import prepare
from paygauge.queries import preparation_sql
from paygauge.settings import SplitSettings
from paygauge.sources import csv_records, files
from paygauge.sources.csv_files import (
    read_csv,
    read_csv_as_text,
    read_csv_with_record_numbers,
    write_csv,
)
from paygauge.sources.csv_records import IrregularCsvError
from paygauge.sources.tables import Tables
from tests.compare import assert_matches_sql, sort_rows, run_sql, to_sorted_tuples

SCHEMA = "a STRING, id BIGINT, b STRING"
LINE_BREAKS = ["\n", "\n\n", "\r", "\r\n"]
EDGE_CASE_FRAGMENTS = [
    *LINE_BREAKS,
    '"',
    '""',
    ",",
    "\\",
    "#",
    " ",
    "яё",
    "\x00",
    "\ufeff",
    "\uffff",
    "🚀",
    "\na,id,b\n",
]
CLEAN_FIELDS = ["description", "title", "experience", "employment", "role", "salary"]


@pytest.fixture
def range_bytes(spark):
    """Yield a setter for the partition size in bytes, and shrink Arrow batches so records also span batches."""

    def set_max_partition_bytes(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield set_max_partition_bytes
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def no_early_results(spark, monkeypatch):
    """Fail any mapInArrow task that yields before consuming all its input, since that can stall on a large file."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def checked_func(batches):
            for result in func(batches):
                if next(batches, None) is not None:
                    raise RuntimeError("a result was sent before all input was read")
                yield result

        return original_map_in_arrow(df, checked_func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)


def make_edge_case_rows(num_rows):
    rng = random.Random(4)

    def make_text():
        return (
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 3, 30])))
            or None
        )

    return [(make_text(), rng.randint(0, 9), make_text()) for _ in range(num_rows)]


def to_csv(rows, line_end="\n"):
    def format_record(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    return "".join(map(format_record, [("a", "id", "b"), *rows]))


def count_rows_per_partition(df):
    return df.select(F.spark_partition_id()).toPandas().value_counts()


@pytest.mark.parametrize(
    ("start", "line_end"), [("", "\n"), ("\ufeff", "\r\n"), ("\n", "\n\r\n\n")]
)
def test_parallel_read_preserves_record_content_and_order(
    spark, tmp_path, unmounted, range_bytes, start, line_end
):
    rows = make_edge_case_rows(300)
    csv_path = tmp_path / "rows.csv"
    content = (start + to_csv(rows, line_end).rstrip("\r\n")).encode()
    csv_path.write_bytes(content)
    range_bytes(1001)
    boundaries = range(1001, len(content), 1001)
    assert any(content[:offset].count(b'"') % 2 for offset in boundaries) and any(
        content[offset] & 0xC0 == 0x80 for offset in boundaries
    )

    actual_df = read_csv_with_record_numbers(spark, unmounted(csv_path), SCHEMA)
    range_bytes(777)
    assert sorted(to_sorted_tuples(actual_df)) == [
        (index, *row) for index, row in enumerate(rows)
    ]
    assert count_rows_per_partition(actual_df).max() < len(rows) / 5
    assert csv_path.read_bytes() == content


def test_handles_partition_boundary_at_any_byte_offset(spark, tmp_path, range_bytes):
    rows = [('"\n', 1, "я"), (None, 2, '\n\n,"')]
    (tmp_path / "rows.csv").write_bytes(to_csv(rows, "\r\n").encode())
    range_bytes(1)
    assert to_sorted_tuples(
        read_csv(spark, f"{tmp_path}/rows.csv", SCHEMA)
    ) == sort_rows(rows)


def test_reads_records_spanning_multiple_partitions(
    spark, tmp_path, range_bytes, monkeypatch
):
    long_rows = [
        ("no quotes, just lines\n" * 400, 2, "one line " * 900),
        ('"\n' * 900, 3, None),
    ]
    rows = [("x", 1, "y"), *long_rows, ("z", 4, "z")]
    (tmp_path / "rows.csv").write_text(to_csv(rows))
    monkeypatch.setattr(csv_records, "KEPT_END_BYTES", 100)
    range_bytes(2000)
    actual_df = read_csv_with_record_numbers(spark, f"{tmp_path}/rows.csv", SCHEMA)
    assert to_sorted_tuples(actual_df) == [
        (index, *row) for index, row in enumerate(rows)
    ]


@pytest.mark.parametrize("listed_directly", [0, 100])
def test_parallel_read_of_large_file_in_directory_matches_sequential_read(
    spark, tmp_path, range_bytes, monkeypatch, listed_directly
):
    monkeypatch.setattr(files, "_FILES_LISTED_DIRECTLY", listed_directly)
    for name, content in {
        "large": to_csv(make_edge_case_rows(200)),
        "small": '"a","id","b"\n"",1,\n',
        "empty": "",
    }.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    sequential_df = read_csv(spark, str(tmp_path), SCHEMA, keep_empty_text=True)
    assert count_rows_per_partition(sequential_df).max() >= 200
    range_bytes(2000)
    parallel_df = read_csv(spark, str(tmp_path), SCHEMA, keep_empty_text=True)
    assert count_rows_per_partition(parallel_df).max() < 100 and to_sorted_tuples(
        parallel_df
    ) == to_sorted_tuples(sequential_df)


def sparingly_quoted(value):
    """Format a field as in hand-written CSV, quoting it only if it would otherwise end early or parse as quoted."""
    text = "" if value is None else str(value)
    needs_quotes = (
        "," in text or "\n" in text or text.startswith('"') or text.endswith("\r")
    )
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


@pytest.mark.parametrize(
    ("size", "line_end", "kept"), [(53, "\n", 1000), (401, "\r\n", 3)]
)
def test_unquoted_fields_can_contain_quotes_and_carriage_returns(
    spark, tmp_path, range_bytes, monkeypatch, size, line_end, kept
):
    rng = random.Random(9)
    fragments = ['5"', '"', '""', " ", "я", "\r", "\uffff", "\x00", "\\", ",", "\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 5))) or None for _ in range(600)
    ]
    rows = list(zip(texts[::2], range(300), texts[1::2]))
    lines = [
        ",".join(map(sparingly_quoted, row)) + line_end
        for row in [("a", "id", "b"), *rows]
    ]
    assert sum(line.count('"') % 2 for line in lines) > 30
    (tmp_path / "rows.csv").write_bytes("".join(lines).encode())
    monkeypatch.setattr(csv_records, "KEPT_END_BYTES", kept)
    range_bytes(size)
    actual_df = read_csv_with_record_numbers(spark, f"{tmp_path}/rows.csv", SCHEMA)
    assert sorted(to_sorted_tuples(actual_df)) == [
        (index, *row) for index, row in enumerate(rows)
    ]
    assert count_rows_per_partition(actual_df).max() < len(rows) / 5


@pytest.mark.parametrize("line", ['5" disk,1,y\nx,2,y\n3" disk,3,y\n', "x,1,a\rb\n"])
def test_bare_quote_or_carriage_return_does_not_force_sequential_read(
    spark, tmp_path, range_bytes, line
):
    (tmp_path / "rows.csv").write_bytes((to_csv([("x", 0, "y")] * 50) + line).encode())
    expected = to_sorted_tuples(read_csv_as_text(spark, str(tmp_path)))
    range_bytes(100)
    parallel_df = read_csv_as_text(spark, f"{tmp_path}/rows.csv")
    assert (
        to_sorted_tuples(parallel_df) == expected
        and len(count_rows_per_partition(parallel_df)) >= 3
    )


@given(st.lists(st.text('",x', max_size=6), min_size=1, max_size=8), st.booleans())
@settings(max_examples=1500)
def test_record_boundaries_match_sequential_parser(texts, starts_in_quotes):
    lines = [f"{text}\n" for text in texts]
    line_buffer = csv_records._LineBuffer(pa.array(lines))
    ends_in_quotes = line_buffer.end_inside(starts_in_quotes).tolist()
    balanced_lines = [
        '"x' * starts_in_quotes + lines[0],
        *lines[1:],
        '"' * ends_in_quotes[-1] + "\n",
    ]
    parser = csv.reader(balanced_lines)
    assert [parser.line_num for _ in parser] == [
        n for n, in_quotes in enumerate([*ends_in_quotes, False], 1) if not in_quotes
    ]
    with (
        nullcontext()
        if line_buffer.is_sound(starts_in_quotes)
        else pytest.raises(csv.Error)
    ):
        list(csv.reader(balanced_lines, strict=True))


def test_file_without_line_feeds_is_not_treated_as_header_only(spark, tmp_path):
    rows = [("x", index, "y") for index in range(5)]
    (tmp_path / "rows.csv").write_bytes(to_csv(rows, "\r").encode())
    assert to_sorted_tuples(read_csv(spark, f"{tmp_path}/rows.csv", SCHEMA)) == rows
    with pytest.raises(IrregularCsvError, match="no line feed"):
        read_csv_with_record_numbers(spark, f"{tmp_path}/rows.csv", SCHEMA)


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "line",
    [
        '"5" disk",1,y\nx,2,y\n',
        'x,1,"never closed\n',
        'x,1,"a"\rb\n',
        'x,1,"' + "cut\n" * 70 + "off",
    ],
)
def test_malformed_file_is_read_in_parallel_but_record_numbering_fails(
    spark, tmp_path, range_bytes, caplog, line
):
    (tmp_path / "rows.csv").write_bytes((to_csv([("x", 0, "y")] * 50) + line).encode())
    expected = to_sorted_tuples(read_csv_as_text(spark, str(tmp_path)))
    range_bytes(100)
    parallel_df = read_csv_as_text(spark, f"{tmp_path}/rows.csv")
    assert (
        to_sorted_tuples(parallel_df) == expected
        and len(count_rows_per_partition(parallel_df)) >= 3
    )
    assert "after byte 300" in caplog.text
    with pytest.raises(IrregularCsvError, match="after byte 300"):
        read_csv_with_record_numbers(spark, f"{tmp_path}/rows.csv", SCHEMA)


def test_single_raw_file_is_cleaned_in_parallel(spark, odd_dir, tmp_path, range_bytes):
    pyarrow.csv.write_csv(
        run_sql(preparation_sql.RAW_ROWS, odd_dir), tmp_path / "raw.csv"
    )
    range_bytes((tmp_path / "raw.csv").stat().st_size // 8)
    prepare.preprocess(
        spark,
        f"{tmp_path}/raw.csv",
        Cleaner.from_tables(Tables(spark, odd_dir)),
        f"{tmp_path}/clean",
    )
    assert len(list(tmp_path.glob("clean/part-*.csv"))) >= 6
    assert_matches_sql(
        prepare.read_clean(spark, f"{tmp_path}/clean"),
        preparation_sql.CLEAN_ROWS,
        odd_dir,
    )


def test_parallel_read_of_clean_file_produces_same_dataset_splits(
    spark, odd_dir, tmp_path, range_bytes
):
    clean_table = run_sql(preparation_sql.CLEAN_ROWS, odd_dir).select(CLEAN_FIELDS)
    write_csv(spark.createDataFrame(clean_table), f"{tmp_path}/clean")
    prepare.split(spark, f"{tmp_path}/clean", SplitSettings(), f"{tmp_path}/expected")
    expected = to_sorted_tuples(prepare.read_splits(spark, f"{tmp_path}/expected"))

    pyarrow.csv.write_csv(clean_table, tmp_path / "clean.csv")
    range_bytes((tmp_path / "clean.csv").stat().st_size // 8)
    source = replace(
        prepare.Source.from_tables(Tables(spark, odd_dir)),
        kind="clean",
        path=f"{tmp_path}/clean.csv",
    )
    assert (
        to_sorted_tuples(
            prepare.prepare(source, None, f"{tmp_path}/out").rows.drop("valid")
        )
        == expected
    )
    assert len(list(tmp_path.glob("out/sets/split=train/part-*.csv"))) >= 6


def test_parallel_validation_fails_only_the_malformed_file(
    spark, tmp_path, range_bytes
):
    valid_csv = ",".join(CLEAN_FIELDS) + "\n" + '"two\nlines",повар,1,2.0,3,900\n' * 200
    # The val file is intentionally malformed.
    for name, content in {
        "train": valid_csv,
        "val": f'{valid_csv}soup,cook,1,2.5,3,900\n"cut off',
        "test": valid_csv,
    }.items():
        (tmp_path / f"{name}.csv").write_text(content)
    range_bytes(1500)
    assert (
        len(count_rows_per_partition(read_csv_as_text(spark, f"{tmp_path}/train.csv")))
        >= 5
    )
    report_df = prepare.validate(
        spark, {name: f"{tmp_path}/{name}.csv" for name in ("train", "val", "test")}
    )
    results = report_df.select("split", "row_count", "invalid_rows", "passed").collect()
    assert results == [
        ("train", 200, 0, True),
        ("val", 202, 2, False),
        ("test", 200, 0, True),
    ]


def test_import_numbers_duplicate_records_and_overwrites_previous_import(
    spark, tmp_path
):
    header = ",salary,role,employment,experience,record_no,title,description\n"
    for records in (
        ["0,1,1,1,1,x,earlier,import\n"],
        [],
        ['7,900,3.0,,0,x,"",soup\n'] * 2,
    ):
        (tmp_path / "val.csv").write_text(header + "".join(records))
        main(
            ["import-stage", f"--file={tmp_path}/val.csv", f"--output={tmp_path}/table"]
        )
        assert spark.read.parquet(f"{tmp_path}/table").count() == len(records)
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/table")) == [
        (n, "soup", None, 0, None, 3, 900.0) for n in (0, 1)
    ]
    with pytest.raises(FileExistsError):
        prepare.import_stage(spark, f"{tmp_path}/val.csv", str(tmp_path))


def test_import_tasks_consume_all_input_before_yielding(
    spark, tmp_path, range_bytes, no_early_results
):
    records = (f'"two\nlines",повар,1,2,3,{index}\n' for index in range(200))
    (tmp_path / "clean.csv").write_text(
        ",".join(CLEAN_FIELDS) + "\n" + "".join(records)
    )
    range_bytes(1500)
    imported_df = prepare.import_stage(
        spark, f"{tmp_path}/clean.csv", f"{tmp_path}/table"
    )
    assert sorted(imported_df.collect()) == [
        (index, "two\nlines", "повар", 1, 2, 3, index) for index in range(200)
    ]


def test_raw_file_preparation_tasks_consume_all_input_before_yielding(
    spark, odd_dir, tmp_path, range_bytes, no_early_results
):
    pyarrow.csv.write_csv(
        run_sql(preparation_sql.RAW_ROWS, odd_dir).drop_columns("role_id"),
        tmp_path / "raw.csv",
    )
    range_bytes((tmp_path / "raw.csv").stat().st_size // 4)
    source = replace(
        prepare.Source.from_tables(Tables(spark, odd_dir)),
        kind="raw",
        path=f"{tmp_path}/raw.csv",
    )
    prepared_df = prepare.prepare(source, None, f"{tmp_path}/out").rows.select(
        CLEAN_FIELDS
    )
    assert_matches_sql(
        prepared_df,
        f"SELECT {', '.join(CLEAN_FIELDS)} FROM ({preparation_sql.CLEAN_ROWS})",
        odd_dir,
    )
