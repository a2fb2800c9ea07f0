"""Tokenization with a pretrained encoder's JSON tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.cluster import configure_executors
from paygauge.functions.text import concat_text
from paygauge.models.arrays import to_lists
from paygauge.sources.files import Location

TOKENIZER_FILE = "tokenizer.json"
MAX_TOKENIZER_BYTES = 64 << 20

# Common padding tokens, used as fallbacks when the file has no padding configuration.
_PAD_TOKENS = ("[PAD]", "<pad>")
_TOKENIZE_BATCH_SIZE = 256


@dataclass(frozen=True)
class FileTokenizer:
    """Tokenizer that takes its vocabulary, rules and special tokens from a file. Only the length is overridden."""

    definition: str

    @classmethod
    def load(cls, location: Location) -> FileTokenizer:
        """Load a tokenizer file, or ``tokenizer.json`` if ``location`` is a folder."""
        file = location / TOKENIZER_FILE if location.is_folder() else location
        if file.size() > MAX_TOKENIZER_BYTES:
            raise ValueError(
                f"{file.path} is larger than the {MAX_TOKENIZER_BYTES:,} bytes that a task may load"
            )
        return cls(file.read_bytes().decode())

    def padder(
        self, max_length: int
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Build a per-task function that maps texts to token ids and attention masks of length ``max_length``."""
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        candidates = [
            (tokenizer.padding or {}).get("pad_id"),
            *map(tokenizer.token_to_id, _PAD_TOKENS),
            0,
        ]
        pad_id = next(candidate for candidate in candidates if candidate is not None)
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_length)

        def tokenize_and_pad(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            batches = (
                texts.slice(start, _TOKENIZE_BATCH_SIZE).to_pylist()
                for start in range(0, len(texts), _TOKENIZE_BATCH_SIZE)
            )
            encoded = [
                encoding.ids
                for batch in batches
                for encoding in tokenizer.encode_batch_fast(batch)
            ]
            sequences = pa.array(encoded, pa.list_(pa.int64()))
            mask = np.arange(max_length) < sequences.value_lengths().to_numpy()[:, None]
            ids = np.full(mask.shape, pad_id, np.int64)
            ids[mask] = sequences.flatten()
            return ids, mask

        return tokenize_and_pad

    def tokenize(self, df: DataFrame, max_length: int) -> DataFrame:
        """Add ``input_ids`` and ``attention_mask``, both padded to ``max_length``."""
        configure_executors(df.sparkSession)
        broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("input_ids ARRAY<BIGINT>, attention_mask ARRAY<INT>")
        def tokenize_by_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids, mask in map(broadcast_tokenizer.value.padder(max_length), batches):
                columns = [to_lists(ids), to_lists(mask.astype(np.int32))]
                yield pa.StructArray.from_arrays(
                    columns, ["input_ids", "attention_mask"]
                )

        tokens = tokenize_by_file(concat_text(F.col("title"), F.col("description")))
        return df.withColumn("_tokens", tokens).select("*", "_tokens.*").drop("_tokens")
