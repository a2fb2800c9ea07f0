"""A pretrained transformer text encoder, run with ONNX Runtime inside Spark tasks."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa

from paygauge.models.encoder import TextEncoder, TextFunction
from paygauge.models.tokenizer_file import TOKENIZER_FILE, FileTokenizer
from paygauge.settings import digest
from paygauge.sources.files import Location

MODEL_FILE = "model.onnx"
MAX_MODEL_BYTES = 1 << 30
_INFERENCE_BATCH_SIZE = 16


@dataclass(frozen=True)
class PretrainedEncoder(TextEncoder):
    """Embeds a text as the ``last_hidden_state`` of its first token (CLS pooling).

    The graph takes ``input_ids``, ``attention_mask`` and optionally ``token_type_ids`` with dynamic batch
    and sequence axes, as in a standard export of a BERT-like model. The tokenizer adds the special tokens.
    """

    kind: ClassVar[str] = "pretrained"

    graph: bytes
    tokenizer: FileTokenizer
    max_length: int

    @classmethod
    def load(cls, folder: Location, max_length: int) -> PretrainedEncoder:
        model_file = folder / MODEL_FILE
        if model_file.size() > MAX_MODEL_BYTES:
            raise ValueError(
                f"{model_file.path} is larger than the {MAX_MODEL_BYTES:,} bytes that a task may load"
            )
        return cls(model_file.read_bytes(), FileTokenizer.load(folder), max_length)

    def save(self, folder: Location) -> None:
        (folder / MODEL_FILE).write_bytes(self.graph)
        (folder / TOKENIZER_FILE).write_bytes(self.tokenizer.definition.encode())

    @cached_property
    def width(self) -> int:
        return self.embedder()(pa.array(["text"])).shape[1]

    @property
    def name(self) -> str:
        return (
            f"{self.kind}-{digest(self.tokenizer.definition, zlib.crc32(self.graph))}"
        )

    def embedder(self) -> TextFunction:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            self.graph, options, ["CPUExecutionProvider"]
        )
        input_names = [graph_input.name for graph_input in session.get_inputs()]
        tokenize_and_pad = self.tokenizer.padder(self.max_length)

        def run_inference(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": 0 * ids,
            }
            non_padding = mask.any(axis=0)
            (states,) = session.run(
                ["last_hidden_state"],
                {name: inputs[name][:, non_padding] for name in input_names},
            )
            return states[:, 0].astype(np.float32)

        def embed(texts: pa.Array) -> np.ndarray:
            ids, mask = tokenize_and_pad(texts)
            # Batch texts of similar length together to minimize padding.
            order = np.argsort(mask.sum(axis=1), kind="stable")
            batches = np.split(
                order, range(_INFERENCE_BATCH_SIZE, len(order), _INFERENCE_BATCH_SIZE)
            )
            return np.concatenate(
                [run_inference(ids[batch], mask[batch]) for batch in batches]
            )[np.argsort(order)]

        return embed
