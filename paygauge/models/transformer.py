"""A pretrained transformer with weights stored in tables. Unlike an exported graph, it can be fine-tuned."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paygauge.cluster import collect_bounded
from paygauge.models.arrays import to_lists, to_matrix
from paygauge.models.attention_layers import TransformerPass, Weights
from paygauge.models.encoder import TextEncoder, TextFunction
from paygauge.models.tokenizer import MAX_VOCAB_SIZE, Tokenizer
from paygauge.schemas import TABLE_SCHEMAS, column_names
from paygauge.settings import digest
from paygauge.sources.files import Location
from paygauge.sources.tables import Tables

LAYERS_TABLE = "encoder_layers"
# Every task holds the layer weights in memory, plus their optimizer moments and gradients during training.
MAX_LAYER_WEIGHTS = 40_000_000

_INPUT_WEIGHTS = column_names(TABLE_SCHEMAS["encoder_input"])[1:]
_LAYER_WEIGHTS = column_names(TABLE_SCHEMAS[LAYERS_TABLE])[2:]
_INFERENCE_BATCH_SIZE = 16


@dataclass(frozen=True)
class TransformerEncoder(TextEncoder):
    """Embeds a text as its final [CLS] hidden state. The tables define the depth, width, heads and vocabulary."""

    kind: ClassVar[str] = "transformer"

    tokenizer: Tokenizer
    vectors: np.ndarray
    weights: Weights
    heads: tuple[int, ...]
    max_length: int

    def __post_init__(self) -> None:
        if self.max_length > (positions := len(self.weights["position_vectors"])):
            raise ValueError(
                f"max_length is {self.max_length}, but the encoder has only {positions} positions"
            )
        if not self.heads or any(
            num_heads < 1 or self.width % num_heads for num_heads in self.heads
        ):
            raise ValueError(
                f"expected at least one layer, and heads that divide the width {self.width}"
            )

    @classmethod
    def load(cls, folder: Location, max_length: int) -> TransformerEncoder:
        tables = Tables(folder.spark, folder.path)
        sizes = (
            f"bigint(size(flatten({name})))"
            for name in _LAYER_WEIGHTS
            if name.endswith("_weight")
        )
        if (
            tables.read(LAYERS_TABLE).selectExpr(f"sum({' + '.join(sizes)})").first()[0]
            or 0
        ) > MAX_LAYER_WEIGHTS:
            raise ValueError(
                f"expected at most {MAX_LAYER_WEIGHTS:,} weights in the layers at {folder.path}"
            )
        layers = tables.read(LAYERS_TABLE).toArrow().sort_by("layer")
        vocab = collect_bounded(
            tables.read("encoder_pieces"), MAX_VOCAB_SIZE, "pieces"
        ).sort_by("piece_id")
        input_layer = collect_bounded(
            tables.read("encoder_input"), 1, "row of encoder_input"
        )
        weights = {
            name: _arrow_to_tensor(input_layer[name][0]) for name in _INPUT_WEIGHTS
        }
        for index in range(len(layers)):
            weights |= {
                f"{index}.{name}": _arrow_to_tensor(layers[name][index])
                for name in _LAYER_WEIGHTS
            }
        heads = tuple(layers["heads"].to_pylist())
        return cls(
            Tokenizer.from_arrow(vocab),
            to_matrix(vocab["vector"]),
            weights,
            heads,
            max_length,
        )

    def save(self, folder: Location) -> None:
        indices = range(len(self.heads))
        tables = Tables(folder.spark, folder.path)
        layers = {
            name: _tensors_to_arrow(
                [self.weights[f"{index}.{name}"] for index in indices]
            )
            for name in _LAYER_WEIGHTS
        }
        columns_by_table: dict[str, Mapping] = {
            "encoder_pieces": self.tokenizer.columns()
            | {"vector": to_lists(self.vectors)},
            "encoder_input": {"encoder_id": [1]}
            | {
                name: _tensors_to_arrow([self.weights[name]]) for name in _INPUT_WEIGHTS
            },
            LAYERS_TABLE: {"layer": indices, "heads": pa.array(self.heads, pa.int32())}
            | layers,
        }
        for name, columns in columns_by_table.items():
            tables.location(name).write_parquet(pa.table(columns))

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    @property
    def name(self) -> str:
        checksums = [
            zlib.crc32(tensor.tobytes())
            for tensor in (self.vectors, *self.weights.values())
        ]
        return f"{self.kind}-{digest(self.tokenizer.pieces, self.heads, checksums)}"

    def embedder(self) -> TextFunction:
        tokenize = self.tokenizer.cutter(self.max_length)

        def embed_batch(tokens: pa.ListArray) -> np.ndarray:
            vectors = self.vectors[tokens.flatten().to_numpy()]
            return TransformerPass(
                self.weights, self.heads, vectors, get_text_offsets(tokens)
            ).embeddings

        def embed(texts: pa.Array) -> np.ndarray:
            tokens = tokenize(texts)
            starts = range(0, len(texts), _INFERENCE_BATCH_SIZE)
            return np.concatenate(
                [
                    embed_batch(tokens[start : start + _INFERENCE_BATCH_SIZE])
                    for start in starts
                ]
            )

        return embed


def get_text_offsets(tokens: pa.ListArray) -> np.ndarray:
    """Return each text's start offset in the flattened token array, followed by the last text's end offset."""
    return np.append(0, np.cumsum(pc.list_value_length(tokens)))


def _arrow_to_tensor(scalar: pa.ListScalar) -> np.ndarray:
    return (
        to_matrix(scalar.values)
        if pa.types.is_nested(scalar.values.type)
        else scalar.values.to_numpy()
    )


def _tensors_to_arrow(tensors: Sequence[np.ndarray]) -> pa.ListArray:
    arrays = [
        to_lists(tensor) if tensor.ndim == 2 else pa.array(tensor) for tensor in tensors
    ]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), pa.concat_arrays(arrays)
    )
