"""CSV readers and writers that preserve free text exactly between pipeline stages.

Fields may contain line breaks, so Spark's CSV source reads each file in a single task. The writer therefore caps the
rows per file. Other tools write a whole stage as one file; ``csv_records`` splits such a file into records in
parallel, and Spark parses their fields.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygauge.schemas import SPLITS, column_names
from paygauge.sources.csv_records import IrregularCsvError, read_records
from paygauge.sources.files import Location, create_overwrite_writer

ROWS_PER_FILE = 100_000

# RFC 4180 quoting. With the default charToEscapeQuoteEscaping, the parser drops NUL characters.
_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
_READ_OPTIONS = _DIALECT | {"multiLine": "true", "enforceSchema": "false"}
WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
# from_csv treats U+FFFF as the end of a record, so quote any unquoted field that contains it.
_ESCAPED_RECORD_SQL = r"""
    IF(NOT contains(record, '\uFFFF'), record, array_join(
        transform(regexp_extract_all(',' || record, ',("(?:[^"]++|"")*+"|[^,]*+)'), field -> IF(
            startswith(field, '"') OR NOT contains(field, '\uFFFF'), field, '"' || replace(field, '"', '""') || '"')),
        ','))
"""

log = logging.getLogger(__name__)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any previous output."""
    create_overwrite_writer(df, path).save(format="csv", **WRITE_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema: str, keep_empty_text: bool = False
) -> DataFrame:
    """Read CSV with an explicit schema, failing on any header or value that does not match it.

    Empty strings are read as null. With ``keep_empty_text``, only unquoted empty fields are null.
    """
    location = Location(spark, path)
    in_ranges = _needs_range_read(location) and read_header(
        spark, path
    ) == column_names(schema)
    return _read(location, schema, _strict_options(keep_empty_text), in_ranges)


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: str,
    optional: Sequence[str] = (),
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV from any tool like ``read_csv``, but match columns by header name and ignore unknown ones.

    The ``optional`` columns are read only if all of them are present. INT columns accept ``3.0``, but not ``3.5``.
    """
    location = Location(spark, path)
    header = read_header(spark, path)
    read_schema, select_exprs = _match_header_to_schema(
        path, header, schema, skipped=() if set(optional) <= set(header) else optional
    )
    # Files in a directory must have matching headers. A single file skips the check, allowing an unnamed index column.
    options = _strict_options(keep_empty_text) | {
        "enforceSchema": str(not location.is_folder())
    }
    return _read(
        location, read_schema, options, _needs_range_read(location)
    ).selectExpr(*select_exprs)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with an unknown schema, taking column names from the header and all values as strings."""
    location = Location(spark, path)
    df = spark.read.options(**_READ_OPTIONS).csv(path)
    if df.columns and _needs_range_read(location):
        return _read(location, df.schema.toDDL(), _READ_OPTIONS, in_ranges=True)
    return df


def read_csv_with_record_numbers(
    spark: SparkSession, path: str, schema: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read one file like ``read_csv_by_name``, prepending a consecutive, zero-based ``record_no`` in file order.

    Each ``optional`` column is read if present. Files with malformed quoting are rejected.
    """
    header = read_header(spark, path)
    if Location(spark, path).is_folder():
        raise ValueError(f"{path} is a folder; records are numbered within one file")
    read_schema, select_exprs = _match_header_to_schema(
        path, header, schema, skipped=[name for name in optional if name not in header]
    )
    parsed_df = _parse_records(
        read_records(spark, path), read_schema, _strict_options(keep_empty_text=False)
    )
    return parsed_df.selectExpr("_record_no AS record_no", *select_exprs)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or a directory of CSV files."""
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def get_split_paths(directory: str) -> dict[str, str]:
    """Return the paths that ``write_splits`` uses for the train, val and test splits."""
    return {split: f"{directory}/split={split}" for split in SPLITS}


def find_split_paths(directory: Location) -> dict[str, str]:
    """Find the three splits in a directory, as ``write_splits`` partitions or single files like ``train_rows.csv``."""
    names, paths = directory.names(), {}
    for split in SPLITS:
        matches = [
            name
            for name in names
            if re.fullmatch(rf"split={split}|{split}([-_].*)?\.csv", name)
        ]
        if len(matches) != 1:
            raise ValueError(
                f"expected one {split} set in {directory.path}, found {len(matches)}"
            )
        paths[split] = (directory / matches[0]).path
    return paths


def write_splits(df: DataFrame, directory: str) -> dict[str, str]:
    """Write CSV partitioned by ``split`` in a single pass, overwriting all previous splits."""
    create_overwrite_writer(df, directory).save(
        format="csv", partitionBy="split", **WRITE_OPTIONS
    )
    header = ",".join(name for name in df.columns if name != "split") + "\n"
    paths = get_split_paths(directory)
    for path in paths.values():
        location = Location(df.sparkSession, path)
        if not location.exists():
            (location / "empty.csv").write_bytes(header.encode())
    return paths


def _needs_range_read(location: Location) -> bool:
    """Return True for a single file, or a directory with a file larger than twice the target partition size."""
    if not location.exists():
        # Let Spark resolve glob patterns and report invalid paths.
        return False
    if not location.is_folder():
        return True
    conf = location.spark._jconf
    cores = location.spark.sparkContext.defaultParallelism
    partition_bytes = min(
        conf.filesMaxPartitionBytes(),
        max(conf.filesOpenCostInBytes(), location.size() // cores),
    )
    return location.largest_file_size() > 2 * partition_bytes


def _read(
    location: Location, schema: str, options: dict[str, str], in_ranges: bool
) -> DataFrame:
    if in_ranges:
        try:
            records = read_records(location.spark, location.path, allow_damage=True)
            return _parse_records(records, schema, options).drop("_record_no")
        except IrregularCsvError as error:
            log.warning("%s, so each file is read from its start by one task", error)
    return location.spark.read.schema(schema).options(**options).csv(location.path)


def _parse_records(
    records: DataFrame, schema: str, options: dict[str, str]
) -> DataFrame:
    """Parse raw CSV records into columns.

    The record number is prepended as the first field, so the parser cannot mistake a leading U+FEFF for a BOM.
    A generator expands the fields, because Catalyst would otherwise reparse a record for each filter on a projected
    field.
    """
    numbered_record = F.concat_ws(",", "record_no", F.expr(_ESCAPED_RECORD_SQL))
    # Set lineSep explicitly; auto-detection would treat a bare carriage return as a line separator.
    fields = F.from_csv(
        numbered_record, f"_record_no BIGINT, {schema}", options | {"lineSep": "\n"}
    )
    return records.select(F.inline(F.array(fields)))


def _match_header_to_schema(
    path: str, header: Sequence[str], schema: str, skipped: Sequence[str]
) -> tuple[str, list[str]]:
    """Return a read schema in header order and the SQL expressions that project it onto the declared schema."""
    declared_types = {
        name: dtype
        for name, dtype in map(str.split, schema.split(","))
        if name not in skipped
    }
    if missing := [name for name in declared_types if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    read_types = {
        name: "DOUBLE" if dtype == "INT" else dtype
        for name, dtype in declared_types.items()
    }
    read_schema = ", ".join(
        f"`{name.replace('`', '``')}` {read_types.get(name, 'STRING')}"
        for name in header
    )
    int_cast = "int(IF({0} % 1 != 0, raise_error('{0} is not a whole number: ' || {0}), {0})) AS {0}"
    return read_schema, [
        int_cast.format(name) if dtype == "INT" else name
        for name, dtype in declared_types.items()
    ]


def _strict_options(keep_empty_text: bool) -> dict[str, str]:
    # Spark reads any string equal to nullValue as null, so use a random sentinel that matches no field.
    return (
        _READ_OPTIONS
        | {"mode": "FAILFAST"}
        | ({"nullValue": uuid.uuid4().hex} if keep_empty_text else {})
    )
