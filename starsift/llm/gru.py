"""A GRU language model with a class-factored softmax, for use inside tasks.

A stream is a concatenation of documents, each terminated by `END_TOKEN`. Each token is predicted
from the preceding tokens in its document, as `P(class) * P(token | class)`. The stream is split
into contiguous lanes, run as a batch one window of steps at a time, with hidden state carried over.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starsift.llm.adam import Adam

END_TOKEN = 0

_TRAINING_LANES = 256
_SCORING_LANES = 512
_SCORED_PER_WINDOW = 8192
_LN2, _SAFE_LOGIT = math.log(2), 80


class Layers(NamedTuple):
    """Per-layer views of a flat parameter array. The last column of an output layer is its bias."""

    inputs: np.ndarray  # (reset, update, candidate) x vocab_size x hidden
    recurrent: np.ndarray  # (reset, update, candidate) x hidden x hidden
    classes: np.ndarray  # classes x (hidden + 1)
    members: np.ndarray  # vocab_size x (hidden + 1)


class _ForwardCache(NamedTuple):
    """Per-step activations from the forward pass over a window."""

    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class Network:
    """A GRU whose output class `c` covers the tokens from `class_bounds[c]` up to the next bound."""

    def __init__(self, class_bounds: np.ndarray, hidden: int, weights: np.ndarray):
        self.class_bounds = class_bounds
        self.hidden = hidden
        self.weights = weights
        class_sizes = np.diff(class_bounds)
        self.class_of = np.repeat(np.arange(len(class_sizes)), class_sizes)

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, class_bounds: np.ndarray, hidden: int
    ) -> "Network":
        """Initialize a network that predicts the unigram distribution given by `frequencies`."""
        n_params = sum(
            np.prod(shape) for shape in _parameter_shapes(class_bounds, hidden)
        )
        network = cls(class_bounds, hidden, np.zeros(n_params, "f4"))
        rng = np.random.default_rng(0)
        layers = network.layers(network.weights)
        layers.inputs[2] = rng.normal(0, 0.3, layers.inputs[2].shape)
        # Initialize the update gates so that some units forget quickly and others slowly.
        layers.inputs[1] = np.linspace(-1, 1.5, hidden)
        layers.recurrent[:] = rng.normal(
            0, 0.3 / np.sqrt(hidden), layers.recurrent.shape
        )
        layers.members[:, -1] = np.log(frequencies)
        layers.classes[:, -1] = np.log(np.add.reduceat(frequencies, class_bounds[:-1]))
        return network

    def with_weights(self, weights: np.ndarray) -> "Network":
        """Return a network with the same architecture and the given weights."""
        return Network(self.class_bounds, self.hidden, weights)

    def layers(self, flat: np.ndarray) -> Layers:
        """Split a flat weight or gradient array into per-layer views."""
        shapes = _parameter_shapes(self.class_bounds, self.hidden)
        parts = np.split(flat, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
        return Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability, given the preceding tokens in its document."""
        doc_starts = np.append(0, np.flatnonzero(stream == END_TOKEN) + 1)
        even_bounds = np.linspace(0, len(stream), _SCORING_LANES + 1)
        lane_bounds = np.unique(doc_starts[np.searchsorted(doc_starts, even_bounds)])
        longest_first = np.argsort(-np.diff(lane_bounds))
        starts = lane_bounds[:-1][longest_first]
        ends = lane_bounds[1:][longest_first]
        layers = self.layers(self.weights)
        log_probs = np.zeros(len(stream), self.weights.dtype)
        state = np.zeros((len(starts), self.hidden), self.weights.dtype)
        while n_lanes := np.count_nonzero(starts < ends):
            starts, ends = starts[:n_lanes], ends[:n_lanes]
            n_steps = min(_SCORED_PER_WINDOW // n_lanes, ends[0] - starts[0])
            positions = starts + np.arange(n_steps)[:, None]
            cache = _forward(
                layers, stream.take(positions - 1, mode="wrap"), state[:n_lanes]
            )
            order, targets = self._by_target(
                stream.take(positions, mode="clip"), positions < ends
            )
            states = cache.after.reshape(-1, self.hidden).take(order, axis=0)
            log_probs[positions.take(order)] = self._predict(layers, states, targets)[0]
            state, starts = cache.after[-1], starts + n_steps
        return log_probs

    def train(
        self, stream: np.ndarray, optimizer: Adam, learning_rate: float, window: int
    ) -> None:
        """Train for one epoch with truncated BPTT: state carries across windows, gradients don't."""
        lane_bounds = np.linspace(0, len(stream), _TRAINING_LANES + 1).astype(np.int64)
        state = np.zeros((_TRAINING_LANES, self.hidden), self.weights.dtype)
        for offset in range(0, np.diff(lane_bounds).max(), window):
            positions = lane_bounds[:-1] + offset + np.arange(window)[:, None]
            inputs, targets = (
                stream.take(positions - lag, mode="wrap") for lag in (1, 0)
            )
            valid = positions < lane_bounds[1:]
            _, gradient, state = self.window_gradient(inputs, targets, valid, state)
            optimizer.step(gradient / valid.size, learning_rate * float(valid.mean()))

    def window_gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        valid: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss over valid targets (steps x lanes), its gradient, and the final state."""
        gradient = np.zeros_like(self.weights)
        layers = self.layers(self.weights)
        grads = self.layers(gradient)
        cache = _forward(layers, inputs, state)
        order, targets = self._by_target(targets, valid)
        states = cache.after.reshape(-1, self.hidden)
        grad_states = np.zeros_like(states)
        log_probs, grad_states[order] = self._predict(
            layers, states.take(order, axis=0), targets, grads
        )
        _backward(layers, grads, inputs, cache, grad_states.reshape(cache.after.shape))
        return -log_probs.sum(), gradient, cache.after[-1]

    def _by_target(
        self, targets: np.ndarray, valid: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices and values of valid targets, sorted so classes are contiguous."""
        keys = np.where(valid, targets, len(self.class_of))
        order = np.argsort(keys, axis=None, kind="stable")[: np.count_nonzero(valid)]
        return order, targets.take(order).astype(np.int64)

    def _predict(
        self,
        layers: Layers,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Layers | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each sorted target's log probability and, if `grads` is given, its state gradient."""
        features = np.ones((len(states), self.hidden + 1), states.dtype)
        features[:, :-1] = states
        log_probs, grad_logits = _softmax(
            layers.classes, features, self.class_of[targets], bool(grads)
        )
        grad_states = grad_logits.T @ layers.classes[:, :-1] if grads else None
        if grads:
            grads.classes[:] = grad_logits @ features
        target_bounds = np.searchsorted(targets, self.class_bounds).tolist()
        for tokens, rows in zip(
            pairwise(self.class_bounds.tolist()), pairwise(target_bounds)
        ):
            if tokens[1] - tokens[0] == 1 or rows[0] == rows[1]:
                continue
            tokens, rows = slice(*tokens), slice(*rows)
            token_weights = layers.members[tokens]
            labels = targets[rows] - tokens.start
            token_log_probs, grad_logits = _softmax(
                token_weights, features[rows], labels, bool(grads)
            )
            log_probs[rows] += token_log_probs
            if grads:
                np.matmul(grad_logits, features[rows], out=grads.members[tokens])
                grad_states[rows] += grad_logits.T @ token_weights[:, :-1]
        return log_probs, grad_states


def _parameter_shapes(class_bounds: np.ndarray, hidden: int) -> list[tuple[int, ...]]:
    vocab_size = class_bounds[-1]
    n_classes = len(class_bounds) - 1
    gate_shapes = [(3, vocab_size, hidden), (3, hidden, hidden)]
    return [*gate_shapes, (n_classes, hidden + 1), (vocab_size, hidden + 1)]


def _softmax(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray, compute_grad: bool
):
    """Return each label's log probability and, if `compute_grad`, the loss gradient per logit."""
    log2_scores = (weights / _LN2) @ features.T
    # Hidden states lie in [-1, 1], so only large weights can make exp2 overflow or underflow.
    if np.abs(weights).sum(axis=1).max() > _SAFE_LOGIT:
        log2_scores -= log2_scores.max(axis=0)
    label_indices = labels * len(labels) + np.arange(len(labels))
    label_logits = log2_scores.take(label_indices) * _LN2
    scores = np.exp2(log2_scores, out=log2_scores)
    totals = scores.sum(axis=0)
    if compute_grad:
        scores *= 1 / totals
        scores.reshape(-1)[label_indices] -= 1
    return label_logits - np.log(totals), scores


def _forward(layers: Layers, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
    """Run a window's forward pass, resetting state at document starts. Gates use `(1 + tanh) / 2`."""
    state_shape = (len(inputs), *state.shape)
    gate_shape = (len(inputs), 3, *state.shape)
    shapes = state_shape, gate_shape, gate_shape, state_shape
    cache = _ForwardCache(*(np.empty(shape, state.dtype) for shape in shapes))
    doc_start_mask = inputs == END_TOKEN
    for tokens, is_doc_start, prev_state, hidden_proj, gates, next_state in zip(
        inputs, doc_start_mask, *cache
    ):
        prev_state[:] = state
        prev_state[is_doc_start] = 0
        np.matmul(prev_state, layers.recurrent, out=hidden_proj)
        layers.inputs.take(tokens, axis=1, out=gates, mode="clip")
        sigmoid_gates, (reset, update, candidate) = gates[:2], gates
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = np.subtract(prev_state, candidate, out=next_state)
        state *= update
        state += candidate
    return cache


def _backward(
    layers: Layers,
    grads: Layers,
    inputs: np.ndarray,
    cache: _ForwardCache,
    grad_states: np.ndarray,
) -> None:
    """Backpropagate state gradients through a window, writing the weight gradients to `grads`."""
    grad_inputs = np.empty((3, *grad_states.shape), grad_states.dtype)
    grad_carry = 0
    recurrent_t = np.ascontiguousarray(layers.recurrent.transpose(0, 2, 1))
    for step in reversed(range(len(inputs))):
        prev_state, (reset, update, candidate) = cache.before[step], cache.gates[step]
        grad_hidden = grad_states[step] + grad_carry
        grad_direct = grad_hidden * update
        grad_candidate = grad_hidden - grad_direct
        grad_pre_tanh = np.multiply(
            grad_candidate, 1 - candidate * candidate, out=grad_inputs[2, step]
        )
        grad_proj = np.empty_like(cache.gates[step])
        np.multiply(grad_pre_tanh, reset, out=grad_proj[2])
        np.multiply(grad_proj[2] * cache.recalled[step, 2], 1 - reset, out=grad_proj[0])
        np.multiply(grad_candidate, cache.after[step] - candidate, out=grad_proj[1])
        grad_proj[:2] *= 2
        grad_inputs[:2, step] = grad_proj[:2]
        grads.recurrent[:] += prev_state.T @ grad_proj
        grad_carry = grad_direct
        for grad_via_gate in grad_proj @ recurrent_t:
            grad_carry += grad_via_gate
        grad_carry[inputs[step] == END_TOKEN] = 0
    order = np.argsort(inputs, axis=None, kind="stable")
    tokens, starts = np.unique(inputs.take(order), return_index=True)
    sorted_grads = grad_inputs.reshape(3, inputs.size, -1).take(order, axis=1)
    grads.inputs[:, tokens] = np.add.reduceat(sorted_grads, starts, axis=1)
