"""Text encoders that map a title and description to a fixed-size embedding."""

from __future__ import annotations

import weakref
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygauge.cluster import collect_bounded, configure_executors
from paygauge.functions.text import concat_text
from paygauge.models.arrays import pack, to_lists, to_matrix, unpack
from paygauge.models.tokenizer import MAX_VOCAB_SIZE, Tokenizer
from paygauge.settings import digest
from paygauge.sources.files import Location
from paygauge.sources.tables import Tables

# Maps a batch of texts to a matrix with one row per text.
TextFunction = Callable[[pa.Array], np.ndarray]

_broadcast_cache: dict[tuple[int, str], Broadcast] = {}


class TextEncoder(ABC):
    """Base class for text encoders. An encoder is broadcast once, and each task builds a batch function from it."""

    kind: ClassVar[str]
    max_length: int

    @property
    @abstractmethod
    def width(self) -> int:
        """The embedding dimension."""

    @property
    @abstractmethod
    def name(self) -> str:
        """The identifier of the encoder and its weights in run logs."""

    @abstractmethod
    def embedder(self) -> TextFunction:
        """Return a function that computes float32 embeddings. Intended for use inside a Spark task."""

    @abstractmethod
    def save(self, folder: Location) -> None:
        """Write everything that ``load`` needs."""

    @classmethod
    @abstractmethod
    def load(cls, folder: Location, max_length: int) -> TextEncoder:
        """Load an encoder for texts of up to ``max_length`` tokens."""

    def projector(self, weights: np.ndarray) -> TextFunction:
        """Return an executor-side function that computes each embedding's dot products with the rows of ``weights``."""
        embed = self.embedder()
        return lambda texts: _project(embed(texts), weights)

    @cached_property
    def identity(self) -> str:
        """A fingerprint shared by encoders that produce identical embeddings."""
        return f"{self.name}-{self.max_length}"

    def has_embedded(self, df: DataFrame) -> bool:
        """Check whether ``df`` has an ``embedding`` from this encoder, using column metadata that persists on write."""
        return (
            "embedding" in df.columns
            and df.schema["embedding"].metadata.get("encoder") == self.identity
        )

    def source(self, df: DataFrame) -> tuple[Column, EmbeddingSource]:
        """Return the input column for tasks and its ``EmbeddingSource``, reusing existing embeddings if possible."""
        configure_executors(df.sparkSession)
        if self.has_embedded(df):
            return F.col("embedding"), EmbeddingSource(None)
        return build_input_text(), EmbeddingSource(self._broadcast(df.sparkSession))

    def embed(self, df: DataFrame, packed: bool = False) -> DataFrame:
        """Add an ``embedding`` column as a float array, or as binary if ``packed`` is set."""
        data_type, to_column = (
            ("binary", pack) if packed else ("array<float>", to_lists)
        )
        if self.has_embedded(df) and dict(df.dtypes)["embedding"] == data_type:
            return df
        input_col, source = self.source(df)

        @F.arrow_udf(data_type)
        def embed_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(to_column, map(source.embedder(), batches))

        return df.withColumn("embedding", embed_text(input_col)).withMetadata(
            "embedding", {"encoder": self.identity}
        )

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        """Return a broadcast cached for this encoder's lifetime. Spark then frees it once no plan references it."""
        key = id(self), spark.sparkContext.applicationId
        if key not in _broadcast_cache:
            _broadcast_cache[key] = spark.sparkContext.broadcast(self)
            weakref.finalize(self, _broadcast_cache.pop, key, None)
        return _broadcast_cache[key]


@dataclass(frozen=True)
class EmbeddingSource:
    """Provides embeddings inside a task, from the broadcast encoder ``shared`` if set, otherwise from stored values."""

    shared: Broadcast | None

    def embedder(self) -> TextFunction:
        return (
            with_text_deduplication(self.shared.value.embedder())
            if self.shared
            else _decode_stored_embeddings
        )

    def projector(self, weights: np.ndarray) -> TextFunction:
        if self.shared:
            return with_text_deduplication(self.shared.value.projector(weights))
        return lambda stored: _project(_decode_stored_embeddings(stored), weights)


def _decode_stored_embeddings(stored: pa.Array) -> np.ndarray:
    return to_matrix(stored) if pa.types.is_nested(stored.type) else unpack(stored)


def _project(embeddings: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum("nd,kd->nk", embeddings.astype(np.float64), weights)


def build_input_text() -> Column:
    """Concatenate a cleaned row's title and description into the encoder input."""
    return concat_text(F.col("title"), F.col("description"))


def with_text_deduplication(func: TextFunction) -> TextFunction:
    """Wrap ``func`` to deduplicate texts per batch. A posting's rows share one text and are usually adjacent."""

    def wrapper(texts: pa.Array) -> np.ndarray:
        encoded = texts.dictionary_encode()
        return func(encoded.dictionary)[encoded.indices.to_numpy()]

    return wrapper


@dataclass(frozen=True)
class MeanPoolingEncoder(TextEncoder):
    """Embeds a text as the mean of its token vectors. A substitute for a transformer, but not equivalent to one."""

    kind: ClassVar[str] = "mean"

    tokenizer: Tokenizer
    vectors: np.ndarray
    max_length: int

    @classmethod
    def from_table(
        cls, word_pieces_df: DataFrame, max_length: int
    ) -> MeanPoolingEncoder:
        table = collect_bounded(word_pieces_df, MAX_VOCAB_SIZE, "pieces").sort_by(
            "piece_id"
        )
        return cls(Tokenizer.from_arrow(table), to_matrix(table["vector"]), max_length)

    @classmethod
    def load(cls, folder: Location, max_length: int) -> MeanPoolingEncoder:
        return cls.from_table(
            Tables(folder.spark, folder.path).read("word_pieces"), max_length
        )

    def save(self, folder: Location) -> None:
        columns = self.tokenizer.columns() | {"vector": to_lists(self.vectors)}
        Tables(folder.spark, folder.path).location("word_pieces").write_parquet(
            pa.table(columns)
        )

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    @property
    def name(self) -> str:
        return f"{self.kind}-{digest(self.tokenizer.pieces, zlib.crc32(self.vectors.tobytes()))}"

    def embedder(self) -> TextFunction:
        tokenize = self.tokenizer.cutter(self.max_length)

        def embed(texts: pa.Array) -> np.ndarray:
            tokens = tokenize(texts)
            indices = tokens.values.to_numpy()
            offsets = tokens.offsets.to_numpy()
            sums = np.empty((len(texts), self.width), np.float32)
            # Process one text at a time to keep the gathered vectors in the CPU cache.
            for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
                self.vectors.take(indices[start:stop], axis=0).sum(
                    axis=0, out=sums[row]
                )
            return sums / np.diff(offsets).astype(np.float32)[:, None]

        return embed

    def projector(self, weights: np.ndarray) -> TextFunction:
        """Project the vocabulary once instead of embedding each text, since a dot product commutes with the mean."""
        tokenize = self.tokenizer.cutter(self.max_length)
        projected_vocab = self.vectors.astype(np.float64) @ weights.T

        def project(texts: pa.Array) -> np.ndarray:
            tokens = tokenize(texts)
            indices = tokens.values.to_numpy()
            offsets = tokens.offsets.to_numpy()
            sums = [
                np.add.reduceat(values[indices], offsets[:-1])
                for values in projected_vocab.T
            ]
            return np.column_stack(sums) / np.diff(offsets)[:, None]

        return project
