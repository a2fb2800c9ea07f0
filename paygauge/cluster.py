"""Spark cluster utilities: session setup, shared scratch storage and size-checked broadcasts."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygauge.sources.files import Location

MAX_BROADCAST_ROWS = 100_000
MAX_BATCH_BYTES = 7 << 19

# Performance tuning only: job results do not depend on the session config.
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Writes partitioned by split keep one file open per split, which avoids sorting the texts first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_package_lock = threading.Lock()
_active_scratch_dir: ContextVar[str | None] = ContextVar("scratch_space", default=None)


def build_session(options: dict[str, str] | None = None) -> SparkSession:
    """Get or create a tuned SparkSession. Master and resources come from ``spark-submit`` or ``options``."""
    return (
        SparkSession.builder.appName("paygauge")
        .config(map=SESSION_OPTIONS | (options or {}))
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="paygauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_application_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory for data needed throughout the application's lifetime."""
    return f"{get_checkpoint_dir(spark)}/paygauge/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data in the active ``scratch_space``, or else the checkpoint directory."""
    scratch_dir = _active_scratch_dir.get()
    return (
        f"{scratch_dir}/{label}-{uuid.uuid4().hex}"
        if scratch_dir
        else new_application_path(spark, label)
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the current thread's intermediate tables in a temporary directory that is deleted on exit.

    DataFrames created inside the block may depend on those tables, so write them elsewhere before exiting.
    """
    with Location(
        spark, f"{get_checkpoint_dir(spark)}/paygauge"
    ).temporary_folder() as scratch_dir:
        token = _active_scratch_dir.set(scratch_dir.path)
        try:
            yield
        finally:
            _active_scratch_dir.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss.

    Checkpointing loses partitioning metadata. If AQE coalesced the result to a single partition,
    ``coalesce(1)`` restores that metadata so downstream aggregations and windows avoid a shuffle.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    return (
        checkpointed_df.coalesce(1)
        if is_single_partition(checkpointed_df)
        else checkpointed_df
    )


def is_single_partition(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() == 1


def freeze_plan(df: DataFrame) -> DataFrame:
    """Pin the current physical plan so downstream operations cannot change its input splits or push down filters."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan by ``key`` so that expensive per-row work uses all cores.

    A scan with at least one partition per core is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def collect_if_small(df: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a word list, vocabulary or model, raising ValueError if it is too large to send to every task."""
    table = collect_if_small(df, limit)
    if table is None:
        raise ValueError(f"expected at most {limit:,} {description}")
    return table


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if ``df`` is within the row limit. Assumes narrow rows."""
    return df if collect_if_small(df, MAX_BROADCAST_ROWS) is None else F.broadcast(df)


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless the session already sets it.

    Spark keeps several off-heap copies of each batch, and by default a text batch can grow to 64 MB.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, MAX_BATCH_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        # A package imported from an archive has already been distributed via --py-files.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        archive_location = Location(
            spark, new_application_path(spark, "package") + ".zip"
        )
        archive_location.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_location.uri)
        _contexts_with_package.add(sc)
