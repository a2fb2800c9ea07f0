"""A read-only Spark data source over key ranges of SQLite files. Runs in both tasks and Spark's planner."""

from __future__ import annotations

import json
import math
import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HEADER = b"SQLite format 3\x00"

_ROWS_PER_FETCH = 250
_BYTES_PER_BATCH = 1 << 20
# Within the bind parameter limit of every SQLite build, leaving room for a key range's own parameters.
_MAX_PARAMETERS = 900
_FILTER_TEMPLATES = {
    datasource.EqualTo: "{} = ?",
    datasource.EqualNullSafe: "{} IS ?",
    datasource.GreaterThan: "{} > ?",
    datasource.GreaterThanOrEqual: "{} >= ?",
    datasource.LessThan: "{} < ?",
    datasource.LessThanOrEqual: "{} <= ?",
    datasource.IsNull: "{} IS NULL",
    datasource.IsNotNull: "{} IS NOT NULL",
    datasource.StringStartsWith: "instr({}, ?) = 1",
    datasource.StringContains: "instr({}, ?) > 0",
}


class Condition(NamedTuple):
    sql: str
    parameters: Sequence[object] = ()


@dataclass
class KeyRange:
    """The half-open key range ``[low, high)`` of a table in one file; None means unbounded.

    ``share`` is an optional (limit, offset) pair that selects a slice of the range, sorted by all columns. Rows that
    tie in that order are identical, so the slices of a range cover each row exactly once on any executor.
    """

    path: str
    table: str
    key: str = ""
    low: Sequence[object] | None = None
    high: Sequence[object] | None = None
    share: Sequence[int] = ()

    def to_json(self) -> str:
        return json.dumps(
            list(vars(self).values()), default=lambda blob: {"blob": blob.hex()}
        )

    @classmethod
    def from_json(cls, text: str) -> KeyRange:
        return cls(
            *json.loads(text, object_hook=lambda value: bytes.fromhex(value["blob"]))
        )

    def conditions(self) -> Iterator[Condition]:
        """Yield the predicates for the range bounds. Null keys, which views can have, belong to the first range."""
        if self.low:
            yield Condition(f"({self.key}) >= ({_marks(self.low)})", self.low)
        if self.high:
            or_null = (
                f" OR {self.key} IS NULL"
                if not self.low and len(self.high) == 1
                else ""
            )
            yield Condition(f"({self.key}) < ({_marks(self.high)}){or_null}", self.high)


class SqliteSource(datasource.DataSource):
    """Distributes the ``ranges`` option, one JSON ``KeyRange`` per line, across at most ``tasks`` partitions.

    The ``pushdown`` option enables filter pushdown to SQLite.
    """

    @classmethod
    def name(cls) -> str:
        return "paygauge-sqlite"

    def reader(self, schema: StructType) -> RangeReader:
        ranges = [
            KeyRange.from_json(line) for line in self.options["ranges"].splitlines()
        ]
        reader_cls = (
            FilterPushdownReader if self.options["pushdown"] == "true" else RangeReader
        )
        return reader_cls(ranges, int(self.options["tasks"]), to_arrow_schema(schema))


class RangeReader(datasource.DataSourceReader):
    def __init__(
        self, ranges: Sequence[KeyRange], tasks: int, schema: pa.Schema
    ) -> None:
        self.ranges = ranges
        self.tasks = min(tasks, len(ranges))
        self.schema = schema
        self.pushed: list[Condition] = []

    def partitions(self) -> list[datasource.InputPartition]:
        return [
            datasource.InputPartition(self.ranges[task :: self.tasks])
            for task in range(self.tasks)
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        for key_range in partition.value:
            with _open_read_only(key_range.path) as conn:
                # Skip pushdown for UTF-16 databases, whose string ordering differs from Spark's.
                pushed = (
                    self.pushed
                    if conn.execute("PRAGMA encoding").fetchone() == ("UTF-8",)
                    else []
                )
                yield from fetch_batches(
                    conn,
                    key_range.table,
                    self.schema,
                    [*key_range.conditions(), *pushed],
                    key_range.share,
                )


class FilterPushdownReader(RangeReader):
    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Push supported filters down to SQLite. Return all filters so that Spark reapplies them after the scan."""
        remaining_params = _MAX_PARAMETERS
        for condition in filter(None, map(self._translate, filters)):
            if len(condition.parameters) <= remaining_params:
                self.pushed.append(condition)
                remaining_params -= len(condition.parameters)
        return filters

    def _translate(self, predicate: datasource.Filter) -> Condition | None:
        if isinstance(predicate, datasource.Not):
            inner = self._translate(predicate.child)
            return inner and Condition(f"NOT ({inner.sql})", inner.parameters)
        column = f"{_cast_to_declared_type(self.schema.field(predicate.attribute[0]))} COLLATE BINARY"
        if isinstance(predicate, datasource.In):
            return Condition(
                f"{column} IN ({_marks(predicate.value)})", predicate.value
            )
        template = _FILTER_TEMPLATES.get(type(predicate))
        return template and Condition(
            template.format(column), [predicate.value] if "?" in template else []
        )


def plan_ranges(
    path: str, table_names: Sequence[str], first_column: str, num_splits: int
) -> list[KeyRange]:
    """Split a table into at most ``num_splits`` key ranges with equal row counts.

    A table is split on its storage key: the rowid, or the primary key if it has no rowid. A view has neither and is
    split on ``first_column``, with skewed values (including null) split further by offset.
    Return an empty list if the file is not a database or contains none of ``table_names``.
    """
    with open(unquote(urlparse(_read_only_uri(path)).path), "rb") as file:
        if file.read(len(HEADER)) != HEADER:
            return []
    with _open_read_only(path) as conn:
        if not (table_info := find_table(conn, table_names)):
            return []
        table, is_view = table_info
        if num_splits == 1:
            return [KeyRange(path, table)]
        target_rows = max(
            1,
            math.ceil(
                conn.execute(f"SELECT count(*) FROM {table}").fetchone()[0] / num_splits
            ),
        )
        if is_view:
            return list(
                _plan_view_ranges(
                    conn, KeyRange(path, table, first_column), target_rows
                )
            )
        key_columns = conn.execute(
            "SELECT printf('\"%w\"', name) FROM pragma_index_info(?)", [table]
        )
        key = ", ".join(name for (name,) in key_columns) or "_rowid_"
        bounds = _every_nth_key(conn, table, key, target_rows)
        return [
            KeyRange(path, table, key, low, high)
            for low, high in pairwise([None, *bounds, None])
        ]


def find_table(
    conn: sqlite3.Connection, table_names: Sequence[str]
) -> tuple[str, bool] | None:
    """Return ``(name, is_view)`` for the first case-insensitive match among the lowercase ``table_names``, or None."""
    table_types = dict(
        conn.execute(
            "SELECT lower(name), type FROM sqlite_master WHERE type IN ('table', 'view')"
        )
    )
    return next(
        (
            (name, table_types[name] == "view")
            for name in table_names
            if name in table_types
        ),
        None,
    )


def fetch_batches(
    conn: sqlite3.Connection,
    table: str,
    schema: pa.Schema,
    conditions: Sequence[Condition] = (),
    limit_offset: Sequence[int] = (),
) -> Iterator[pa.RecordBatch]:
    where = " AND ".join(f"({condition.sql})" for condition in conditions) or "TRUE"
    query = f"SELECT {', '.join(map(_cast_to_declared_type, schema))} FROM {table} WHERE {where}"
    if limit_offset:
        order_by = ", ".join(
            f"{_cast_to_declared_type(field)} COLLATE BINARY" for field in schema
        )
        query += f" ORDER BY {order_by} LIMIT ? OFFSET ?"
    cursor = conn.execute(
        query,
        [
            *(value for condition in conditions for value in condition.parameters),
            *limit_offset,
        ],
    )
    batches, buffered_bytes = [], 0
    while rows := cursor.fetchmany(_ROWS_PER_FETCH):
        batches.append(pa.record_batch(list(zip(*rows)), schema=schema))
        if (buffered_bytes := buffered_bytes + batches[-1].nbytes) >= _BYTES_PER_BATCH:
            yield pa.concat_batches(batches)
            batches, buffered_bytes = [], 0
    if batches:
        yield pa.concat_batches(batches)


def _plan_view_ranges(
    conn: sqlite3.Connection, remaining: KeyRange, target_rows: int
) -> Iterator[KeyRange]:
    """Split a view into key ranges, ending each after the key value that brings it to ``target_rows`` rows."""
    row_count = 0
    for value, count in conn.execute(
        f"SELECT {remaining.key}, count(*) FROM {remaining.table} GROUP BY 1 ORDER BY 1"
    ):
        if row_count >= target_rows:
            yield from _split_range_by_offset(
                replace(remaining, high=[value]), row_count, target_rows
            )
            remaining = replace(remaining, low=[value])
            row_count = 0
        row_count += count
    yield from _split_range_by_offset(remaining, row_count, target_rows)


def _split_range_by_offset(
    key_range: KeyRange, row_count: int, target_rows: int
) -> list[KeyRange]:
    """Split a range into slices of fewer than ``2 * target_rows`` rows. The last has no limit (-1 in SQLite)."""
    if row_count < 2 * target_rows:
        return [key_range]
    size = math.ceil(row_count / (row_count // target_rows))
    return [
        replace(key_range, share=[size if offset + size < row_count else -1, offset])
        for offset in range(0, row_count, size)
    ]


def _every_nth_key(
    conn: sqlite3.Connection, table: str, key: str, step: int
) -> Iterator[tuple]:
    """Yield a range boundary every ``step`` rows. SQLite skips the rows in between without decoding them."""
    bound = conn.execute(
        f"SELECT {key} FROM {table} ORDER BY {key} LIMIT 1 OFFSET {step}"
    ).fetchone()
    while bound:
        yield bound
        query = f"SELECT {key} FROM {table} WHERE ({key}) > ({_marks(bound)}) ORDER BY {key} LIMIT 1 OFFSET {step - 1}"
        bound = conn.execute(query, bound).fetchone()


def _cast_to_declared_type(field: pa.Field) -> str:
    """Return SQL that casts a column to its declared type, since SQLite lets any column hold any type."""
    return f"CAST({field.name} AS {'INTEGER' if pa.types.is_integer(field.type) else 'TEXT'})"


def _marks(values: Iterable[object]) -> str:
    return ", ".join("?" for _ in values)


def _read_only_uri(path: str) -> str:
    """Build a read-only SQLite URI from a mounted file's URI or a distributed file's ``SparkFiles`` name."""
    if path.startswith("file:"):
        return f"{path}?mode=ro"
    return f"{Path(SparkFiles.get(path)).as_uri()}?mode=ro&immutable=1"


def _open_read_only(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(_read_only_uri(path), uri=True))
