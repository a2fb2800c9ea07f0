"""Parallel, read-only access to tables in SQLite files.

Files are detected by their header and table names are matched case-insensitively. On a mounted file system, a large
table or view is split into key ranges with equal row counts, one per task. SQLite cannot open files in HDFS or an
object store, so large remote files are first distributed to every executor and then read by key range in the same
way. A file small enough for a single task is loaded in full by that task.
"""

from __future__ import annotations

import math
import posixpath
import sqlite3
import weakref
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import reduce
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paygauge import schemas
from paygauge.cluster import new_application_path, freeze_plan, ship_package
from paygauge.sources.files import FileEntry, Location
from paygauge.sources.sqlite_source import (
    HEADER,
    SqliteSource,
    fetch_batches,
    find_table,
    plan_ranges,
)
from paygauge.sources.tables import create_local_dataframe

BYTES_PER_TASK = 64 << 20
# Minimum split size when the input is too small to give every core BYTES_PER_TASK.
_MIN_BYTES_PER_TASK = 1 << 20
# The largest file that Spark can load as a single binary value.
MAX_REMOTE_BYTES = 2_000_000_000

# Source databases may name the job role table "role".
_TABLE_ALIASES = {"job_role": ("job_role", "role")}

_distributed_files: weakref.WeakKeyDictionary[SparkContext, dict[tuple, str]] = (
    weakref.WeakKeyDictionary()
)
_registered_sessions: weakref.WeakSet[SparkSession] = weakref.WeakSet()

# Creates a new scan, with filter pushdown to SQLite if the argument is true.
_ScanFactory = Callable[[bool], DataFrame]


def read_sqlite(
    spark: SparkSession, path: str, table: str, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read a source table from one database file, or from all database files under a folder.

    Files without the table are skipped, and ``ValueError`` is raised if no file has it. ``where`` calls chained
    directly on the result are pushed down to SQLite where possible, so files read by key range are filtered at source.
    """
    ship_package(spark)
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[table])
    location = Location(spark, path)
    scanner = _TableScanner(
        location, _TABLE_ALIASES.get(table, (table,)), schema, bytes_per_task
    )
    if not (factories := list(scanner.openers())):
        raise ValueError(
            f"no database file at {path} holds a table {' or '.join(scanner.names)}"
        )
    return _PushdownDataFrame(
        lambda pushdown: reduce(
            DataFrame.union, (factory(pushdown) for factory in factories)
        )
    )


class _PushdownDataFrame(ClassicDataFrame):
    """A DataFrame whose ``where`` creates a separate scan and plans it eagerly.

    Spark 4.1 caches one reader per loaded Python data source, with the filters of the most recently planned query.
    Two queries over the same DataFrame could lose rows to each other's filters, so filtered scans are never shared.
    """

    def __new__(cls, *_: object) -> _PushdownDataFrame:
        return object.__new__(cls)

    def __init__(
        self, factory: _ScanFactory, conditions: Sequence[Column | str] = ()
    ) -> None:
        df = (
            freeze_plan(reduce(DataFrame.filter, conditions, factory(True)))
            if conditions
            else factory(False)
        )
        super().__init__(df._jdf, df.sparkSession)
        self._opener = factory
        self._conditions = conditions

    def filter(self, condition: Column | str) -> DataFrame:
        try:
            return _PushdownDataFrame(self._opener, [*self._conditions, condition])
        except AnalysisException:
            # A column reference such as df.id is bound to this scan and cannot be resolved against a new one.
            return super().filter(condition)

    where = filter


@dataclass(frozen=True)
class _TableScanner:
    location: Location
    names: Sequence[str]
    schema: StructType
    bytes_per_task: int

    @property
    def _cores(self) -> int:
        return self.location.spark.sparkContext.defaultParallelism

    def openers(self) -> Iterator[_ScanFactory]:
        """Yield a scan factory for each read strategy needed by the files that contain the table."""
        files = list(self.location.files())
        if urlparse(self.location.uri).scheme == "file":
            yield from self._in_ranges({file.uri: file.size for file in files})
            return
        # Distributed files are stored on every executor, so read in place if there are enough files to use all cores.
        size_limit = min(
            max(self.bytes_per_task, sum(file.size for file in files) // self._cores),
            MAX_REMOTE_BYTES,
        )
        yield from self._whole(
            [file for file in files if file.size <= size_limit], size_limit
        )
        large_files = (
            file for file in files if file.size > size_limit and _is_database(file)
        )
        yield from self._in_ranges(
            {_distribute_file(file): file.size for file in large_files}
        )

    def _in_ranges(self, sizes: dict[str, int]) -> Iterator[_ScanFactory]:
        spark = self.location.spark
        table_names = self.names
        first_column = self.schema.names[0]

        def plan_file_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file in (file for batch in batches for file in batch.to_pylist()):
                ranges = plan_ranges(
                    file["path"], table_names, first_column, file["parts"]
                )
                yield pa.record_batch(
                    {
                        "range": pa.array(
                            [key_range.to_json() for key_range in ranges], pa.string()
                        )
                    }
                )

        split_bytes = min(
            self.bytes_per_task,
            max(_MIN_BYTES_PER_TASK, sum(sizes.values()) / self._cores),
        )
        split_counts = [
            (path, math.ceil(size / split_bytes)) for path, size in sizes.items()
        ]
        ranges_df = create_local_dataframe(
            spark, split_counts, "path STRING, parts BIGINT"
        ).mapInArrow(plan_file_ranges, "range STRING")
        if split_counts and (
            ranges := "\n".join(ranges_df.toArrow()["range"].to_pylist())
        ):
            _register_source(spark)
            options = {
                "ranges": ranges,
                "tasks": max(
                    self._cores, sum(sizes.values()) // self.bytes_per_task + 1
                ),
            }
            yield lambda pushdown: spark.read.load(
                None, SqliteSource.name(), self.schema, pushdown=pushdown, **options
            )

    def _whole(
        self, files: Sequence[FileEntry], size_limit: int
    ) -> Iterator[_ScanFactory]:
        if not files:
            return
        root = self.location.uri
        table_names = self.names
        schema = to_arrow_schema(self.schema)
        for file in files:
            if any(
                name[:1] in ("_", ".")
                for name in file.uri.removeprefix(root).split("/")
            ) and _is_database(file):
                hint = "put it on a file system that every executor has mounted"
                raise ValueError(f"{file.uri} has a name that Spark skips; {hint}")

        def detect_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"found": [True]})
                for conn in _deserialize_databases(batches)
                if find_table(conn, table_names)
            )

        def read_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for conn in _deserialize_databases(batches):
                if table_info := find_table(conn, table_names):
                    yield from fetch_batches(conn, table_info[0], schema)

        files_df = self.location.spark.read.load(
            self.location.path, "binaryFile", recursiveFileLookup=True
        )
        contents_df = files_df.where(f"length <= {size_limit}").select("content")
        if not contents_df.mapInArrow(detect_table, "found BOOLEAN").isEmpty():
            yield lambda _: contents_df.mapInArrow(read_table, self.schema)


def _register_source(spark: SparkSession) -> None:
    if spark not in _registered_sessions:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
        spark.dataSource.register(SqliteSource)
        _registered_sessions.add(spark)


def _is_database(file: FileEntry) -> bool:
    return file.location.read_bytes(len(HEADER)) == HEADER


def _distribute_file(file: FileEntry) -> str:
    """Distribute this file version to the executors, once per application, and return its ``SparkFiles`` name.

    Spark identifies added files by basename only and never refetches them, so each version is copied to a unique name.
    """
    spark = file.location.spark
    version = (file.uri, file.size, file.modified)
    names_by_version = _distributed_files.setdefault(spark.sparkContext, {})
    if version not in names_by_version:
        staged_file = Location(spark, new_application_path(spark, "database"))
        file.location.copy_to(staged_file)
        spark.sparkContext.addFile(staged_file.uri)
        names_by_version[version] = posixpath.basename(staged_file.path)
    return names_by_version[version]


def _deserialize_databases(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[sqlite3.Connection]:
    for batch in batches:
        for value in batch["content"]:
            content = bytearray(value.as_buffer())
            if content.startswith(HEADER):
                # These two header bytes may enable WAL mode, which in-memory databases do not support.
                content[18:20] = b"\x01\x01"
                with closing(sqlite3.connect(":memory:")) as conn:
                    conn.deserialize(content)
                    yield conn
