"""Output directories and small control files (markers, manifests, weights) on any file system Spark supports."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Py4J encodes bytes as text, which takes several times their size in memory, so transfer them in chunks.
_CHUNK_BYTES = 4 << 20
_FILES_LISTED_DIRECTLY = 100


class FileEntry(NamedTuple):
    location: Location
    uri: str
    size: int
    modified: int


class Location:
    """A file or directory, accessed via the Hadoop FileSystem API with the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _hadoop(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _path(self) -> Any:
        return self._hadoop("Path")(self.path)

    @cached_property
    def _system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Create a randomly named subdirectory and delete it when the context exits."""
        temp_dir = self / f"scratch-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            recursive = True
            temp_dir._system.delete(temp_dir._path, recursive)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def files(self) -> Iterator[FileEntry]:
        """Recursively yield all files at or under this path, including hidden ones. A missing path yields nothing."""
        for status in self._system.listStatus(self._path) if self.exists() else ():
            path = status.getPath()
            location = Location(self.spark, path.toString())
            if status.isDirectory():
                yield from location.files()
            else:
                yield FileEntry(
                    location,
                    path.toUri().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def largest_file_size(self) -> int:
        """Return the size in bytes of the largest file at or under this path.

        Large directories are listed with Spark, which is faster than listing them from Python.
        """
        if (
            self._system.getContentSummary(self._path).getFileCount()
            <= _FILES_LISTED_DIRECTLY
        ):
            return max((file.size for file in self.files()), default=0)
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr("max(length)").first()[0] or 0

    def version(self) -> list[Any]:
        """Return a cheap fingerprint that changes when the content is overwritten or appended to."""
        return [
            self.uri,
            self.size(),
            self._system.getFileStatus(self._path).getModificationTime(),
        ]

    def read_bytes(self, max_bytes: int | None = None) -> bytes:
        """Read the entire file, or only its first ``max_bytes`` bytes."""
        with closing(self._system.open(self._path)) as stream:
            if max_bytes is not None:
                return bytes(stream.readNBytes(max_bytes))
            return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))

    def write_bytes(self, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial write."""
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        with closing(self._system.create(temp_path)) as stream:
            for start in range(0, len(content), _CHUNK_BYTES):
                stream.write(content[start : start + _CHUNK_BYTES])
        if self.exists():
            self._replace_with(temp_path)
        elif not self._system.rename(temp_path, self._path):
            raise OSError(f"could not write {self.path}")

    def _replace_with(self, temp_path: Any) -> None:
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(temp_path, self._path, options)

    def copy_to(self, target: Location) -> None:
        """Stream this file to a new file at ``target``, which may be on another file system."""
        delete_source = overwrite = False
        self._hadoop("FileUtil").copy(
            self._system,
            self._path,
            target._system,
            target._path,
            delete_source,
            overwrite,
            self._system.getConf(),
        )

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value, ensure_ascii=False, indent=2).encode())

    def write_parquet(self, table: pa.Table) -> None:
        """Write a small Arrow table as one Parquet file without starting a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.write_bytes(buffer.getvalue().to_pybytes())


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer for ``path``, refusing to overwrite anything but previous output with the same columns.

    A hidden marker file next to the directory lists the output columns. It is written first, so it also identifies
    partially written output. This prevents a mistyped path from destroying unrelated data or the job's own input.
    """
    output_dir = Location(df.sparkSession, path)
    parent, name = posixpath.split(output_dir.path)
    marker = Location(df.sparkSession, posixpath.join(parent, f".{name}.paygauge"))
    if not marker.exists() or marker.read_json() != df.columns:
        if output_dir.names():
            raise FileExistsError(
                f"{path} holds something other than this job's output; choose a new folder"
            )
        marker.write_json(df.columns)
    return df.write.mode("overwrite").option("path", path)
