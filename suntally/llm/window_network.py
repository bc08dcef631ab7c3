"""A small network that predicts a masked token from its left and right context using a hierarchical softmax.

A target is a leaf index in a tree, and each level applies a softmax over the children of the current node. Every level
is conditioned on the context: the first on the hidden layer, and the rest on the hidden layer scaled by the gates of
the first-level node. Each node has its own bias.

All parameters are stored in one flat array, so that independently trained replicas can be averaged. Matrices are
column-major, so looking up a token's embedding or gates copies contiguous memory, and those activations have one row
per token. The odds have one column per token instead, which lets the softmax run along the long axis.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from suntally.llm.arrays import group_offsets

# Sentinel target for padding and context-only positions.
NO_TARGET = -1
_MAX_LOGIT = 30


class Layers(NamedTuple):
    """Views into the flat parameters. Each level has an output matrix, and biases with one column per parent node."""

    table: np.ndarray
    mixing: np.ndarray
    hidden_bias: np.ndarray
    gates: np.ndarray
    outputs: list[np.ndarray]
    biases: list[np.ndarray]


class _SoftmaxLevel(NamedTuple):
    """Per-token state of a level: current node, target child, input activations, and exponentiated child logits."""

    nodes: np.ndarray
    chosen: np.ndarray
    seen: np.ndarray
    odds: np.ndarray


class _ScratchBuffers:
    """Named buffers reused across batches to avoid the page faults and cache evictions of new allocations."""

    def __init__(self, dtype: np.dtype) -> None:
        self._dtype, self._arrays = dtype, {}

    def array(self, name: str, *shape: int) -> np.ndarray:
        size = math.prod(shape)
        if name not in self._arrays or len(self._arrays[name]) < size:
            self._arrays[name] = np.empty(size, self._dtype)
        return self._arrays[name][:size].reshape(shape)

    def product(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.matmul(left, right, out=self.array(name, len(left), right.shape[1]))

    def lookup(self, name: str, layer: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Gather each key's column of ``layer`` as a row. Bounds checking would make NumPy write to a copy first."""
        return layer.T.take(
            keys, axis=0, out=self.array(name, *keys.shape, len(layer)), mode="clip"
        )


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture. The context is ``reach`` tokens per side, each mapped to one of ``inputs`` embeddings."""

    reach: int = 2
    inputs: int = 4096
    embedding: int = 16
    hidden: int = 32
    children: tuple[int, ...] = (16, 16, 16)
    batch_tokens: int = 2048
    rate: float = 0.1

    @property
    def classes(self) -> int:
        """The number of nodes directly above the leaves."""
        return math.prod(self.children[:-1])

    @property
    def branches(self) -> int:
        return self.children[-1]

    def initial(self, leaf_priors: np.ndarray) -> np.ndarray:
        """Return initial parameters that predict each leaf's corpus frequency regardless of context."""
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        rng = np.random.default_rng(0)
        layers = self.layers(parameters)
        for layer in (layers.table, layers.mixing, layers.hidden_bias):
            layer[:] = rng.normal(0, 0.2, layer.shape)
        layers.gates[:] = 1
        for bias in layers.biases:
            node_priors = leaf_priors.reshape(*bias.T.shape, -1).sum(axis=2).T
            bias[:] = np.log(np.maximum(node_priors / node_priors.sum(axis=0), 1e-300))
        return parameters

    def layers(self, parameters: np.ndarray) -> Layers:
        shapes = self._shapes()
        parts = np.split(
            parameters,
            group_offsets([rows * columns for rows, columns in shapes])[1:-1],
        )
        views = [
            part.reshape(shape, order="F")
            for part, shape in zip(parts, shapes, strict=True)
        ]
        return Layers(*views[:4], views[4::2], views[5::2])

    def log_chances(
        self, parameters: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log-probability, or 0 for ``NO_TARGET``. Expects ``reach`` padding tokens at each end.

        Each input's contribution to the hidden layer is precomputed for every window position and then looked up.
        """
        layers = self.layers(parameters)
        probs = np.ones(len(inputs))
        scratch = _ScratchBuffers(parameters.dtype)
        projections = [
            (layers.table.T @ mixing.T).T
            for mixing in np.hsplit(layers.mixing, 2 * self.reach)
        ]
        projections[0] += layers.hidden_bias
        for target_slice, context_slice in self._batches(len(inputs)):
            first, *others = self._neighbours(inputs[context_slice])
            hidden = scratch.lookup("hidden", projections[0], first)
            for projection, neighbours in zip(projections[1:], others, strict=True):
                hidden += scratch.lookup("spare", projection, neighbours)
            for _, child_idx, _, odds in self._descend(
                layers, hidden, targets[target_slice], scratch
            )[1]:
                probs[target_slice] *= odds.take(_entries(child_idx)) / odds.sum(axis=0)
        return np.where(targets == NO_TARGET, 0, np.log(probs))

    def train(
        self,
        parameters: np.ndarray,
        grad_sq_sums: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        """Run one AdaGrad pass over a sequence, in place. ``grad_sq_sums`` accumulates the squared gradients."""
        gradient = np.empty_like(parameters)
        temp = np.empty_like(parameters)
        scratch = _ScratchBuffers(parameters.dtype)
        layers = self.layers(parameters)
        grads = self.layers(gradient)
        for target_slice, context_slice in self._batches(len(inputs)):
            self._backward(
                layers, inputs[context_slice], targets[target_slice], grads, scratch
            )
            grad_sq_sums += np.multiply(gradient, gradient, out=temp)
            gradient *= self.rate
            parameters -= np.divide(gradient, np.sqrt(grad_sq_sums, out=temp), out=temp)

    def gradient(
        self, parameters: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood. ``inputs`` has ``reach`` extra tokens per side."""
        gradient = np.empty_like(parameters)
        self._backward(
            self.layers(parameters),
            inputs,
            targets,
            self.layers(gradient),
            _ScratchBuffers(parameters.dtype),
        )
        return gradient

    def _descend(
        self,
        layers: Layers,
        hidden: np.ndarray,
        targets: np.ndarray,
        scratch: _ScratchBuffers,
    ) -> tuple[np.ndarray, list[_SoftmaxLevel]]:
        """Return the gates and softmax levels on the path to each target. Applies ReLU to ``hidden`` in place."""
        hidden.clip(0, np.inf, out=hidden)
        path = np.unravel_index(np.maximum(targets, 0), self.children)
        gates = scratch.lookup("gates", layers.gates, path[0])
        nodes = np.zeros_like(path[0])
        levels = []
        gated = np.multiply(gates, hidden, out=scratch.array("spare", *hidden.shape))
        for child_idx, output, bias in zip(
            path, layers.outputs, layers.biases, strict=True
        ):
            activations = gated if levels else hidden
            odds = scratch.product(f"odds {len(levels)}", output, activations.T)
            odds += scratch.lookup("biases", bias, nodes).T if levels else bias
            np.exp(odds.clip(-_MAX_LOGIT, _MAX_LOGIT, out=odds), out=odds)
            levels.append(_SoftmaxLevel(nodes, child_idx, activations, odds))
            nodes = nodes * len(output) + child_idx
        return gates, levels

    def _backward(
        self,
        layers: Layers,
        inputs: np.ndarray,
        targets: np.ndarray,
        grads: Layers,
        scratch: _ScratchBuffers,
    ) -> None:
        """Overwrite ``grads`` with a batch's gradient. Error terms reuse activation buffers no longer needed."""
        windows = scratch.lookup(
            "windows", layers.table, np.column_stack(self._neighbours(inputs))
        )
        windows, loss_mask = windows.reshape(len(targets), -1), (
            targets != NO_TARGET
        ).astype(windows.dtype)
        hidden = scratch.product("hidden", windows, layers.mixing.T)
        hidden += layers.hidden_bias.T
        gates, levels = self._descend(layers, hidden, targets, scratch)
        for (nodes, child_idx, activations, errors), output, bias in zip(
            levels, grads.outputs, grads.biases, strict=True
        ):
            errors *= loss_mask / errors.sum(axis=0)
            errors.reshape(-1)[_entries(child_idx)] -= loss_mask
            output[:] = errors @ activations
            _sum_by_key(nodes, errors, bias)

        lower_errors = np.vstack([level.odds for level in levels[1:]])
        gated_errors = scratch.product(
            "spare", lower_errors.T, np.vstack(layers.outputs[1:])
        )
        hidden_errors = np.multiply(gates, gated_errors, out=gates)
        _sum_by_key(
            levels[0].chosen,
            np.multiply(gated_errors, hidden, out=gated_errors).T,
            grads.gates,
        )
        hidden_errors += scratch.product("spare", levels[0].odds.T, layers.outputs[0])
        hidden_errors *= hidden > 0
        grads.mixing[:] = hidden_errors.T @ windows
        _sum_by_key(levels[0].nodes, hidden_errors.T, grads.hidden_bias)

        window_errors = scratch.product("windows", layers.mixing.T, hidden_errors.T)
        embedding_errors = np.zeros((self.embedding, len(inputs)), windows.dtype)
        errors_by_position = window_errors.reshape(-1, self.embedding, len(targets))
        for neighbour_errors, errors in zip(
            self._neighbours(embedding_errors), errors_by_position, strict=True
        ):
            neighbour_errors += errors
        _sum_by_key(inputs, embedding_errors, grads.table)

    def _neighbours(self, batch: np.ndarray) -> list[np.ndarray]:
        """Return a shifted view of the batch for each window position, omitting the centre to mask the target."""
        num_tokens = batch.shape[-1] - 2 * self.reach
        return [
            batch[..., start : start + num_tokens]
            for start in range(2 * self.reach + 1)
            if start != self.reach
        ]

    def _batches(self, length: int) -> list[tuple[slice, slice]]:
        starts = range(self.reach, length - self.reach, self.batch_tokens)
        spans = [
            (start, min(start + self.batch_tokens, length - self.reach))
            for start in starts
        ]
        return [
            (slice(start, end), slice(start - self.reach, end + self.reach))
            for start, end in spans
        ]

    def _shapes(self) -> list[tuple[int, int]]:
        shapes = [
            (self.embedding, self.inputs),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
        ]
        shapes.append((self.hidden, self.children[0]))
        for level, num_children in enumerate(self.children):
            shapes += (num_children, self.hidden), (
                num_children,
                math.prod(self.children[:level]),
            )
        return shapes


def _entries(rows: np.ndarray) -> np.ndarray:
    """Return the flat indices that select the given row from each column of a matrix."""
    return rows * len(rows) + np.arange(len(rows))


def _sum_by_key(keys: np.ndarray, columns: np.ndarray, out: np.ndarray) -> None:
    """Overwrite ``out`` with the sum of ``columns`` per key. With few keys, a one-hot matrix product is faster."""
    if out.shape[1] <= 32:
        out[:] = columns @ np.eye(out.shape[1], dtype=out.dtype).take(keys, axis=0)
        return
    out[:] = 0
    for totals, values in zip(out, columns, strict=True):
        np.add.at(totals, keys, values)
