"""The layers of a BERT-like transformer and their gradients (Vaswani et al., NeurIPS 2017), for use within a task.

A batch is worked through in runs of a few texts, whose matrices stay in the processor's cache. The tokens of a run are
the columns of one matrix, so nothing is spent on padding and NumPy loops over long rows. Only each text's first
position is wanted in the end, and the last layer computes no other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

Weights = dict[str, np.ndarray]

NORM_EPSILON = 1e-12
TOKENS_PER_RUN = 2048
# Attention scores within this distance of zero can be exponentiated as they are, even in single precision.
_SAFE_SCORE = 40
# The constants of formula 7.1.26 of Abramowitz and Stegun, which gives the error function to within 1.5e-7.
_ERF_SCALE = 0.3275911
_ERF_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


class TransformerPass:
    """The ``embeddings`` of texts whose piece ``vectors`` lie between consecutive ``offsets``.

    ``heads`` has the number of attention heads of each layer. A layer's weights are named like ``0.query_weight``.
    """

    def __init__(
        self,
        weights: Weights,
        heads: Sequence[int],
        vectors: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        firsts = np.flatnonzero(np.diff(offsets[:-1] // TOKENS_PER_RUN, prepend=-1))
        self._texts = _offsets_to_slices(np.append(firsts, len(offsets) - 1))
        bounds = (offsets[texts.start : texts.stop + 1] for texts in self._texts)
        self._runs = [
            _ChunkPass(weights, heads, vectors[own[0] : own[-1]], own - own[0])
            for own in bounds
        ]
        self.embeddings = np.ascontiguousarray(
            np.concatenate([run.output.T for run in self._runs])
        )

    def backward(self, by_embeddings: np.ndarray) -> tuple[np.ndarray, Weights]:
        """The gradients by the piece vectors and by all weights."""
        by_vectors, gradients = [], {}
        for texts, run in zip(self._texts, self._runs):
            by_tokens, own = run.backward(by_embeddings[texts].T)
            by_vectors.append(by_tokens)
            gradients = (
                {name: values + gradients[name] for name, values in own.items()}
                if gradients
                else own
            )
        return np.concatenate(by_vectors), gradients


class _ChunkPass:
    def __init__(
        self,
        weights: Weights,
        heads: Sequence[int],
        vectors: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        self._positions = weights["position_vectors"]
        self._texts = _offsets_to_slices(offsets)
        placed = vectors + np.concatenate(
            [self._positions[: text.stop - text.start] for text in self._texts]
        )
        self._steps: list[_LayerNorm | _EncoderLayer] = [
            _LayerNorm(weights, "input_norm", np.ascontiguousarray(placed.T))
        ]
        for number, count in enumerate(heads):
            is_last = number == len(heads) - 1
            self._steps.append(
                _EncoderLayer(
                    weights,
                    number,
                    count,
                    self._steps[-1].output,
                    offsets,
                    first_only=is_last,
                )
            )
        self.output = self._steps[-1].output

    def backward(self, change: np.ndarray) -> tuple[np.ndarray, Weights]:
        change = change.copy()
        gradients = {"position_vectors": np.zeros_like(self._positions)}
        for step in reversed(self._steps):
            change = step.backward(change, gradients)
        by_tokens = np.ascontiguousarray(change.T)
        for text in self._texts:
            gradients["position_vectors"][: text.stop - text.start] += by_tokens[text]
        return by_tokens, gradients


class _EncoderLayer:
    def __init__(
        self,
        weights: Weights,
        number: int,
        heads: int,
        states: np.ndarray,
        offsets: np.ndarray,
        first_only: bool,
    ) -> None:
        self._query, self._key, self._value, self._mix, self._up, self._down = (
            _Linear(weights, f"{number}.{name}")
            for name in ("query", "key", "value", "mix", "up", "down")
        )
        self._asking = offsets[:-1] if first_only else slice(None)
        asking = states[:, self._asking]
        projections = (
            self._query.apply(asking),
            self._key.apply(states),
            self._value.apply(states),
        )
        self._attention = _Attention(*projections, heads, offsets, first_only)
        mixed = self._mix.apply(self._attention.output)
        mixed += asking
        self._attended = _LayerNorm(weights, f"{number}.attention_norm", mixed)
        activated, self._slope = _gelu(self._up.apply(self._attended.output))
        fed = self._down.apply(activated)
        fed += self._attended.output
        self._last = _LayerNorm(weights, f"{number}.output_norm", fed)
        self.output = self._last.output

    def backward(self, change: np.ndarray, gradients: Weights) -> np.ndarray:
        change = self._last.backward(change, gradients)
        by_up = self._down.backward(change, gradients)
        by_up *= self._slope
        change += self._up.backward(by_up, gradients)
        change = self._attended.backward(change, gradients)
        by_query, by_key, by_value = self._attention.backward(
            self._mix.backward(change, gradients)
        )
        change += self._query.backward(by_query, gradients)
        by_states = self._key.backward(by_key, gradients)
        by_states += self._value.backward(by_value, gradients)
        by_states[:, self._asking] += change
        return by_states


class _Attention:
    """Text by text, or with only first positions asking, all texts at once with the others' tokens masked.

    The weights have a row per key and a column per query. They stay unnormalized, beside their totals.
    """

    def __init__(
        self,
        queries: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
        heads: int,
        offsets: np.ndarray,
        masked: bool,
    ) -> None:
        self._heads = heads
        self._scale = 1 / math.sqrt(len(queries) // heads)
        queries *= self._scale
        self._inputs = queries, keys, values = list(
            map(self._by_head, (queries, keys, values))
        )
        self._averages = np.empty_like(queries)
        self._totals = np.empty_like(queries[:, :1])
        self._blocks: list[tuple[slice, np.ndarray]] = []
        is_safe = _max_l2_norm(queries) * _max_l2_norm(keys) < _SAFE_SCORE
        ones = np.ones((1, offsets[-1]), keys.dtype)
        for own in [slice(None)] if masked else _offsets_to_slices(offsets):
            odds = keys[..., own].mT @ queries[..., own]
            if masked:
                others = np.where(np.eye(len(offsets) - 1), 0, -np.inf).astype(
                    odds.dtype
                )
                odds += others.repeat(np.diff(offsets), axis=0)
            if not is_safe:
                odds -= odds.max(axis=1, keepdims=True)
            np.exp(odds, out=odds)
            np.matmul(values[..., own], odds, out=self._averages[..., own])
            np.matmul(ones[:, own], odds, out=self._totals[..., own])
            self._blocks.append((own, odds))
        self._averages /= self._totals
        self.output = _merge_heads(self._averages)

    def backward(self, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (queries, keys, values), by_sums = (
            self._inputs,
            self._by_head(change) / self._totals,
        )
        by_queries, (by_keys, by_values) = np.empty_like(queries), np.empty(
            (2, *keys.mT.shape), keys.dtype
        )
        # A total is the weighted sum of one more value that is always 1, so one product gives both parts.
        by_totals = -np.einsum("hdt,hdt->ht", by_sums, self._averages)[:, None]
        by_both = np.hstack([by_sums, by_totals])
        with_ones = np.hstack([values, np.ones_like(values[:, :1])])
        for own, odds in self._blocks:
            by_scores = with_ones[..., own].mT @ by_both[..., own]
            by_scores *= odds
            np.matmul(keys[..., own], by_scores, out=by_queries[..., own])
            np.matmul(by_scores, queries[..., own].mT, out=by_keys[:, own])
            np.matmul(odds, by_sums[..., own].mT, out=by_values[:, own])
        by_queries *= self._scale
        return (
            _merge_heads(by_queries),
            _merge_heads(by_keys.mT),
            _merge_heads(by_values.mT),
        )

    def _by_head(self, matrix: np.ndarray) -> np.ndarray:
        return matrix.reshape(self._heads, -1, matrix.shape[1])


class _Linear:
    def __init__(self, weights: Weights, name: str) -> None:
        self._name = name
        self._weight = weights[f"{name}_weight"]
        self._bias = weights[f"{name}_bias"]
        self._inputs = np.empty(0)

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        self._inputs, output = inputs, self._weight @ inputs
        output += self._bias[:, None]
        return output

    def backward(self, change: np.ndarray, gradients: Weights) -> np.ndarray:
        gradients[f"{self._name}_weight"], gradients[f"{self._name}_bias"] = (
            change @ self._inputs.T,
            _fast_sum(change),
        )
        return self._weight.T @ change


class _LayerNorm:
    """Overwrites its ``inputs``, and in the backward pass its ``change``."""

    def __init__(self, weights: Weights, name: str, inputs: np.ndarray) -> None:
        self._name = name
        self._scale = weights[f"{name}_scale"]
        self._normal = inputs
        shares = np.full(len(inputs), 1 / len(inputs), inputs.dtype)
        self._normal -= shares @ inputs
        self.output = np.square(self._normal)
        self._precision = 1 / np.sqrt(shares @ self.output + NORM_EPSILON)
        self._normal *= self._precision
        np.multiply(self._normal, self._scale[:, None], out=self.output)
        self.output += weights[f"{name}_shift"][:, None]

    def backward(self, change: np.ndarray, gradients: Weights) -> np.ndarray:
        product = change * self._normal
        shares = self._scale / len(change)
        gradients[f"{self._name}_scale"], gradients[f"{self._name}_shift"] = _fast_sum(
            product
        ), _fast_sum(change)
        through_statistics = np.multiply(self._normal, shares @ product, out=product)
        through_statistics += shares @ change
        change *= self._scale[:, None]
        change -= through_statistics
        change *= self._precision
        return change


def _gelu(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value times the standard normal probability of lying below it, in place, and the slope of that."""
    bell = np.square(values)
    fraction = np.abs(values)
    stretch = math.sqrt(2) / _ERF_SCALE
    bell *= -0.5
    np.exp(bell, out=bell)
    fraction += stretch
    np.divide(stretch, fraction, out=fraction)
    below = fraction * (-_ERF_COEFFICIENTS[-1] / 2)
    for coefficient in reversed(_ERF_COEFFICIENTS[:-1]):
        below -= coefficient / 2
        below *= fraction
    below *= bell
    below += 0.5
    # Flipping the sign bits is several times as fast as copysign.
    bits = np.dtype(f"i{values.itemsize}")
    signs = np.bitwise_and(
        values.view(bits), np.iinfo(bits).min, out=fraction.view(bits)
    )
    np.bitwise_xor(below.view(bits), signs, out=below.view(bits))
    below += 0.5
    bell *= values
    bell *= 1 / math.sqrt(2 * math.pi)
    return np.multiply(values, below, out=values), np.add(bell, below, out=bell)


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return [slice(start, stop) for start, stop in pairwise(offsets.tolist())]


def _merge_heads(by_head: np.ndarray) -> np.ndarray:
    return by_head.reshape(-1, by_head.shape[2])


def _max_l2_norm(by_head: np.ndarray) -> float:
    return math.sqrt(np.einsum("hdt,hdt->ht", by_head, by_head).max())


def _fast_sum(matrix: np.ndarray) -> np.ndarray:
    """A product with ones is several times as fast as ``sum``."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)
