"""A small causal self-attention language model over subword ids, with backpropagation, in NumPy.

One attention head attends over a context window, using a fixed distance penalty instead of position embeddings.
With a single head the key and value projections are redundant, so they are folded into ``query`` and
``from_context``. A hidden layer combines the result with the current token and predicts the *class* of the next one;
a token's probability within its class is its share of the training counts (Goodman, ICASSP 2001). Probabilities
therefore sum to one without a matrix product over the whole vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from paygauge.llm.batches import RaggedArray, ranges

# Within these bounds, softmax is numerically stable in float32 without an extra pass to find the maximum.
_MAX_TOTAL, _MAX_LOGIT = 1e20, 60
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.99, 1e-8
_TOKENS_PER_CHUNK = 200_000
_EMBEDDING_DAMPING = 4


@dataclass(frozen=True)
class ModelSettings:
    """Model dimensions and learning rates. A window holds ``2 * stride`` tokens, of which the second half is scored."""

    width: int = 16
    hidden: int = 16
    stride: int = 16
    classes: int = 96
    batch_windows: int = 160
    learning_rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.width % 2:
            raise ValueError("width must be even")

    def shapes(self) -> dict[str, tuple[int, int]]:
        """Return the shapes of the non-embedding weights."""
        return {
            "query": (self.width, self.width),
            "from_token": (self.width, self.hidden),
            "from_context": (self.width, self.hidden),
            "output": (self.hidden, self.classes),
        }


@dataclass(frozen=True)
class ContextWindows:
    """Documents packed into blocks of ``stride`` tokens. A window is a block plus the preceding block.

    Each document is preceded by a block of boundary tokens to prevent cross-document attention. ``targets`` holds the
    next tokens, ending with the boundary, and ``scored`` flags non-padding targets. Both exclude the first block.
    """

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray

    @classmethod
    def batches(
        cls, documents: RaggedArray, boundary_id: int, settings: ModelSettings
    ) -> Iterator[ContextWindows]:
        stride = settings.stride
        batch_tokens = settings.stride * settings.batch_windows
        for chunk in documents.parts(_TOKENS_PER_CHUNK):
            padded_lengths = (chunk.lengths // stride + 2) * stride
            starts = np.cumsum(padded_lengths) - padded_lengths
            positions = ranges(starts, chunk.lengths)
            stream = np.full(padded_lengths.sum() + 1, boundary_id, np.intp)
            targets = stream[stride + 1 :]
            loss_mask = np.zeros(padded_lengths.sum() - stride, bool)
            targets[positions] = chunk.values
            loss_mask[positions] = loss_mask[starts + chunk.lengths] = True
            for start in range(0, len(targets), batch_tokens):
                stop = min(start + batch_tokens, len(targets))
                yield cls(
                    stream[start : stop + stride].reshape(-1, stride),
                    targets[start:stop],
                    loss_mask[start:stop],
                )


class AttentionModel:
    """Stores all weights in one ``table``: an embedding row per token (boundary token last), then the dense weights."""

    def __init__(
        self,
        settings: ModelSettings,
        classes: np.ndarray,
        log_shares: np.ndarray,
        table: np.ndarray,
    ) -> None:
        self.settings = settings
        self.classes = classes
        self.log_shares = log_shares
        self.table = table
        self.boundary = len(classes) - 1
        distances = np.arange(settings.stride, 2 * settings.stride)[
            :, None
        ] - np.arange(2 * settings.stride)
        self.causal_mask = ((distances >= 0) / (1 + np.abs(distances))).astype(
            table.dtype
        )

    @classmethod
    def untrained(
        cls, settings: ModelSettings, counts: np.ndarray, classes: np.ndarray
    ) -> AttentionModel:
        """Initialize a model that predicts the smoothed unigram ``counts``, using the given token ``classes``."""
        token_probs = (counts + 0.1) / (counts + 0.1).sum()
        class_probs = np.bincount(classes, token_probs, settings.classes)

        dense_rows = math.ceil(
            sum(map(math.prod, settings.shapes().values())) / settings.width
        )
        rng = np.random.default_rng(settings.seed)
        table = rng.normal(
            0, settings.width**-0.5, (len(counts) + dense_rows, settings.width)
        ).astype(np.float32)
        model = cls(
            settings,
            classes,
            np.log(token_probs / class_probs[classes]).astype(np.float32),
            table,
        )
        output = model.weights()["output"]
        output[0], output[1:] = np.log(np.maximum(class_probs, 1e-9)), 0
        return model

    def with_table(self, table: np.ndarray) -> AttentionModel:
        return AttentionModel(self.settings, self.classes, self.log_shares, table)

    def weights(self) -> dict[str, np.ndarray]:
        """Return views of the non-embedding weights."""
        views = {}
        remaining = self.table[self.boundary + 1 :].reshape(-1)
        for name, shape in self.settings.shapes().items():
            views[name], remaining = (
                remaining[: math.prod(shape)].reshape(shape),
                remaining[math.prod(shape) :],
            )
        return views

    def token_log_probabilities(self, documents: RaggedArray) -> RaggedArray:
        """Return, per document, the natural log probability of each token followed by that of the closing boundary."""
        weights = self.weights()
        batches = ContextWindows.batches(documents, self.boundary, self.settings)
        log_probs = [
            ForwardPass(self, weights, batch).log_probabilities() for batch in batches
        ]
        return RaggedArray.from_lengths(
            np.concatenate(log_probs), documents.lengths + 1
        )

    def trained(self, documents: RaggedArray) -> AttentionModel:
        """Return a copy of the model trained for one epoch, with learning rates decaying linearly to zero."""
        model = self.with_table(self.table.copy())
        weights = model.weights()
        optimizer = _Optimizer(model)
        total = remaining = len(documents.values) + len(documents)
        for batch in ContextWindows.batches(documents, self.boundary, self.settings):
            optimizer.step(
                batch.inputs.ravel(),
                *ForwardPass(model, weights, batch).gradients(),
                remaining / total,
            )
            remaining -= int(np.count_nonzero(batch.scored))
        return model


class ForwardPass:
    """A forward pass over a batch of windows. Softmax normalization is deferred so that it divides smaller arrays."""

    def __init__(
        self,
        model: AttentionModel,
        weights: dict[str, np.ndarray],
        batch: ContextWindows,
    ) -> None:
        self._model = model
        self._weights = weights
        self._batch = batch
        blocks = model.table.take(batch.inputs, axis=0)
        self._shape = num_windows, stride, width = blocks[1:].shape
        self._windows = np.ndarray(
            (num_windows, 2 * stride, width),
            blocks.dtype,
            blocks,
            strides=blocks.strides,
        )
        # Multiplying tiles this small keeps them in the CPU cache and avoids repacking in BLAS.
        self._parts = stride, num_windows, -1
        self._tokens = blocks[1:].reshape(self._parts)

        self._queries = (self._tokens @ weights["query"]).reshape(self._shape)
        self._keys = self._windows.mT.copy()
        self._attention, self._attention_totals = self._attend(safely=False)
        if (
            not 1 / _MAX_TOTAL
            < self._attention_totals.min()
            <= self._attention_totals.max()
            < _MAX_TOTAL
        ):
            self._attention, self._attention_totals = self._attend(safely=True)
        self._context = (self._attention @ self._windows).reshape(self._parts)
        self._context /= self._attention_totals

        self._hidden = self._tokens @ weights["from_token"]
        self._hidden += self._context @ weights["from_context"]
        np.tanh(self._hidden, out=self._hidden)
        # The first unit is constant, so the first row of the output weights acts as the bias.
        self._hidden[..., 0] = 1
        self._odds = self._hidden @ (weights["output"] / math.log(2))
        np.exp2(self._odds, out=self._odds)
        self._totals = (
            self._odds @ np.ones(model.settings.classes, blocks.dtype)
        ).ravel()
        self._right = np.arange(
            0, self._odds.size, model.settings.classes
        ) + model.classes.take(batch.targets)

    @np.errstate(over="ignore", invalid="ignore")
    def _attend(self, safely: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return masked attention weights and their row sums. Only extreme scores need the slower max subtraction."""
        scores = self._queries @ self._keys
        mask = self._model.causal_mask
        if safely:
            scores[:, mask == 0] = -np.inf
            scores -= scores.max(axis=2, keepdims=True)
        np.multiply(np.exp(scores, out=scores), mask, out=scores)
        return scores, _row_sums(scores.reshape(self._parts), self._shape[2])

    def log_probabilities(self) -> np.ndarray:
        """Return the log probabilities of the scored targets."""
        class_log_probs = np.log(self._odds.take(self._right)) - np.log(self._totals)
        return (class_log_probs + self._model.log_shares.take(self._batch.targets))[
            self._batch.scored
        ]

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients of the summed negative log-likelihood for each input embedding and the flat dense weights.

        This overwrites the cached activations, so the pass cannot be reused.
        """
        transposed = {name: values.T.copy() for name, values in self._weights.items()}
        num_windows, stride, width = self._shape
        self._odds.ravel()[self._right] -= self._totals
        scale = (
            (self._batch.scored / self._totals)
            .repeat(self._hidden.shape[2])
            .reshape(self._parts)
        )
        scaled_hidden = self._hidden * scale
        d_output = scaled_hidden.mT @ self._odds
        d_hidden = self._odds @ transposed["output"]
        scale -= np.multiply(scaled_hidden, self._hidden, out=scaled_hidden)
        d_hidden *= scale
        del self._odds, self._hidden, scale, scaled_hidden

        d_sums = d_hidden @ transposed["from_context"]
        d_sums /= self._attention_totals
        d_scores = d_sums.reshape(self._shape) @ self._keys
        d_scores -= _row_sums(d_sums * self._context, 2 * stride).reshape(
            d_scores.shape
        )
        d_scores *= self._attention
        d_queries = (d_scores @ self._windows).reshape(self._parts)
        d_windows = self._attention.mT @ d_sums.reshape(self._shape)
        d_windows += d_scores.mT @ self._queries

        d_blocks = np.zeros((num_windows + 1, stride, width), d_sums.dtype)
        np.add(
            d_hidden @ transposed["from_token"],
            d_queries @ transposed["query"],
            out=d_blocks[1:].reshape(self._parts),
        )
        d_blocks[1:] += d_windows[:, stride:]
        d_blocks[:-1] += d_windows[:, :stride]
        d_weights = (
            self._tokens.mT @ d_queries,
            self._tokens.mT @ d_hidden,
            self._context.mT @ d_hidden,
            d_output,
        )
        return d_blocks.reshape(-1, width), np.hstack(
            [grad.reshape(stride, -1) for grad in d_weights]
        ).sum(axis=0)


class _Optimizer:
    """Updates embeddings with sparse SGD on each token's mean gradient in the batch, and dense weights with Adam."""

    def __init__(self, model: AttentionModel) -> None:
        self._settings = model.settings
        weights = model.weights()
        self._output = weights["output"]
        self._others = model.table[model.boundary + 1 :].reshape(-1)[
            : sum(values.size for values in weights.values())
        ]
        self._first, self._second, self._steps = (
            np.zeros_like(self._others),
            np.zeros_like(self._others),
            0,
        )
        self._uses = np.zeros(model.boundary + 1, np.float32)
        # View pairs of weights as complex numbers to halve the number of scatter-add indices.
        self._pairs = model.table.view(np.complex64)
        max_inputs = (self._settings.batch_windows + 1) * self._settings.stride
        self._columns = np.tile(np.arange(self._pairs.shape[1]), max_inputs)

    def step(
        self,
        tokens: np.ndarray,
        d_embeddings: np.ndarray,
        d_weights: np.ndarray,
        decay: float,
    ) -> None:
        self._uses[tokens] = _EMBEDDING_DAMPING
        np.add.at(self._uses, tokens, np.float32(1))
        d_embeddings *= (
            -decay * self._settings.embedding_rate / self._uses.take(tokens)
        )[:, None]
        indices = (tokens * self._pairs.shape[1]).repeat(self._pairs.shape[1])
        indices += self._columns[: len(indices)]
        np.add.at(
            self._pairs.reshape(-1), indices, d_embeddings.view(np.complex64).ravel()
        )

        self._steps += 1
        self._first += (1 - _BETA_1) * (d_weights - self._first)
        self._second += (1 - _BETA_2) * (d_weights * d_weights - self._second)
        rate = (
            decay
            * self._settings.learning_rate
            * math.sqrt(1 - _BETA_2**self._steps)
            / (1 - _BETA_1**self._steps)
        )
        self._others -= rate * self._first / (np.sqrt(self._second) + _EPSILON)
        self._output /= np.maximum(np.abs(self._output).sum(axis=0) / _MAX_LOGIT, 1)


def _row_sums(matrix: np.ndarray, repeats: int) -> np.ndarray:
    """Return each row's sum ``repeats`` times. For short rows this is several times faster than ``sum`` and broadcasting."""
    return matrix @ np.ones((matrix.shape[-1], repeats), matrix.dtype)
