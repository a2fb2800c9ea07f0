"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paygauge.sources.tables import read_stream


class StreamJob(ABC):
    """Incrementally updates the output in ``folder`` as files arrive.

    The checkpoint is stored in the same folder, so a restarted job resumes where it stopped.
    No job sets a watermark, so late-arriving rows are never dropped.
    """

    sources: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Poll each ``<input_dir>/<table>`` every ``interval``. If it is unset, process available files and stop."""
        streams = [
            read_stream(self.spark, table, f"{input_dir}/{table}", files_per_batch)
            for table in self.sources
        ]
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer from one input stream per entry in ``sources``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output committed so far."""
