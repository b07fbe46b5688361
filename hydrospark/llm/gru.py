"""A small GRU language model (Cho et al., 2014) with a fixed vocabulary, implemented in NumPy.

The output layer is a class-factored softmax: the network predicts one of `CLASSES` classes, then
one of that class's `MEMBERS` tokens. This requires 64 logits per token instead of 1024.

Documents, each ending in `EOS_ID`, are concatenated and split into parallel streams that are
processed one window at a time. The hidden state carries over between windows and is reset at the
start of each document. Arrays have shape (time, feature, stream).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

CLASSES = MEMBERS = 32
VOCAB_SIZE = CLASSES * MEMBERS
EOS_ID = 0
HIDDEN_SIZE = 16
WINDOW = 16

_WEIGHT_SHAPES = {
    "embedding": (HIDDEN_SIZE, VOCAB_SIZE),
    "input": (3 * HIDDEN_SIZE, HIDDEN_SIZE),
    "recurrent": (3 * HIDDEN_SIZE, HIDDEN_SIZE),
    "gate_bias": (3 * HIDDEN_SIZE, 1),
    "class": (CLASSES, HIDDEN_SIZE),
    "class_bias": (CLASSES, 1),
    "member": (CLASSES, MEMBERS, HIDDEN_SIZE),
    "member_bias": (CLASSES, MEMBERS, 1),
}
_WEIGHT_END_OFFSETS = np.cumsum([math.prod(shape) for shape in _WEIGHT_SHAPES.values()])
_MAX_STREAMS, _MIN_UPDATES = 512, 64
_TOKENS_PER_BATCH = WINDOW * _MAX_STREAMS


class _ForwardCache(NamedTuple):
    """Forward-pass activations for one window, cached for the backward pass."""

    embedded: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    before: np.ndarray
    states: np.ndarray


def unpack_weights(params: np.ndarray) -> dict[str, np.ndarray]:
    """Return the named weight matrices as views into a flat parameter vector."""
    parts = np.split(params, _WEIGHT_END_OFFSETS[:-1])
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(_WEIGHT_SHAPES.items(), parts)
    }


def init_weights(token_counts: np.ndarray, seed: int) -> np.ndarray:
    """Create a parameter vector that predicts the unigram distribution. Counts must be positive."""
    params = np.zeros(_WEIGHT_END_OFFSETS[-1], np.float32)
    rng = np.random.default_rng(seed)
    weights = unpack_weights(params)
    for name, std in (("embedding", 0.1), ("input", 0.25), ("recurrent", 0.1)):
        weights[name][:] = rng.normal(0, std, _WEIGHT_SHAPES[name])
    # Bias the update gate towards the previous state, so that it persists for several tokens.
    weights["gate_bias"][:HIDDEN_SIZE, 0] = np.linspace(-1, 3, HIDDEN_SIZE)
    counts = token_counts.reshape(CLASSES, MEMBERS, 1)
    weights["class_bias"][:] = np.log(counts.sum(axis=1) / counts.sum())
    weights["member_bias"][:] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return params


def train(params: np.ndarray, tokens: np.ndarray, learning_rate: float) -> np.ndarray:
    """Train for one epoch with Adam and truncated backpropagation, and return the new weights."""
    num_streams = int(np.clip(len(tokens) // (WINDOW * _MIN_UPDATES), 1, _MAX_STREAMS))
    bounds = np.linspace(0, len(tokens), num_streams + 1).astype(np.int64)
    # Fewer streams give noisier gradients, so scale down the learning rate.
    learning_rate *= (num_streams / _MAX_STREAMS) ** 0.25
    params, state = params.copy(), np.zeros((HIDDEN_SIZE, num_streams), params.dtype)
    exp_avg = np.zeros_like(params)
    exp_avg_sq = np.zeros_like(params)
    for step, offset in enumerate(range(0, np.diff(bounds).max(), WINDOW), 1):
        _, *window = _get_next_window(tokens, bounds[:-1] + offset, bounds[1:], WINDOW)
        grad, state = compute_gradient(params, *window, state)
        exp_avg += 0.1 * (grad - exp_avg)
        exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
        params -= (
            learning_rate
            * exp_avg
            / (1 - 0.9**step)
            / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 0.1)
        )
    return params


def compute_log_likelihoods(
    params: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood (natural log) of each document delimited by ``offsets``."""
    weights = unpack_weights(params)
    log_probs = np.empty(len(tokens), params.dtype)
    even_bounds = np.linspace(0, len(tokens), _MAX_STREAMS + 1)
    bounds = np.unique(offsets[np.searchsorted(offsets, even_bounds, side="right") - 1])
    starts, ends = bounds[:-1], bounds[1:]
    state = np.zeros((HIDDEN_SIZE, len(starts)), params.dtype)
    while len(starts):
        steps = min(_TOKENS_PER_BATCH // len(starts), (ends - starts).max())
        positions, inputs, targets, is_valid = _get_next_window(
            tokens, starts, ends, steps
        )
        states = _forward(weights, inputs, state).states
        order, _, _, class_probs, member_probs = _predict(weights, states, targets)
        target_ids = targets.ravel()[order]
        columns = np.arange(len(order))
        probs = (
            class_probs[target_ids // MEMBERS, columns]
            * member_probs[target_ids % MEMBERS, columns]
        )
        is_valid = is_valid.ravel()[order]
        log_probs[positions.ravel()[order][is_valid]] = np.log(probs[is_valid])
        is_active = starts + steps < ends
        starts = starts[is_active] + steps
        ends = ends[is_active]
        state = states[-1][:, is_active]
    return np.add.reduceat(log_probs, offsets[:-1], dtype=np.float64)


def compute_gradient(
    params: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    is_valid: np.ndarray,
    state: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of one window's summed cross-entropy loss and the final hidden state."""
    flat_grad = np.zeros_like(params)
    weights = unpack_weights(params)
    grads = unpack_weights(flat_grad)
    cache = _forward(weights, inputs, state)
    d_states = _softmax_backward(weights, grads, cache.states, targets, is_valid)

    update, reset, candidate = np.split(cache.gates, 3, axis=1)
    d_candidate = (1 - update) * (1 - candidate * candidate)
    d_update = (cache.before - candidate) * update * (1 - update)
    d_hidden_proj = d_candidate * reset
    d_recurrent = np.stack(
        [d_update, d_hidden_proj * cache.recalled * (1 - reset), d_hidden_proj], 1
    )
    d_carry = 0
    state_mask = (inputs != EOS_ID).astype(params.dtype)
    for t in reversed(range(len(inputs))):
        d_states[t] += d_carry
        d_recurrent[t] *= d_states[t]
        d_state_via_gates = weights["recurrent"].T @ d_recurrent[t].reshape(
            3 * HIDDEN_SIZE, -1
        )
        d_carry = (d_state_via_gates + d_states[t] * update[t]) * state_mask[t]

    d_gates = d_recurrent.reshape(cache.gates.shape)
    grads["recurrent"][:] = (d_gates @ cache.before.mT).sum(axis=0)
    d_gates[:, 2 * HIDDEN_SIZE :] = d_candidate * d_states
    grads["input"][:] = (d_gates @ cache.embedded.mT).sum(axis=0)
    grads["gate_bias"][:, 0] = d_gates.sum(axis=0).sum(axis=1)
    d_embedded = weights["input"].T @ d_gates
    for feature, row in enumerate(grads["embedding"]):
        row[:] = np.bincount(inputs.ravel(), d_embedded[:, feature].ravel(), VOCAB_SIZE)
    return flat_grad, cache.states[-1]


def _get_next_window(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions, inputs, targets and validity mask for each stream's next window."""
    positions = starts + np.arange(steps)[:, None]
    # Index -1 wraps to the final EOS token, so the first document is preceded by EOS like the rest.
    inputs, targets = (
        tokens.take(idx, mode="wrap").astype(np.intp)
        for idx in (positions - 1, positions)
    )
    return positions, inputs, targets, positions < ends


def _forward(
    weights: dict[str, np.ndarray], inputs: np.ndarray, state: np.ndarray
) -> _ForwardCache:
    embedded = weights["embedding"].take(inputs, axis=1).transpose(1, 0, 2)
    gates = weights["input"] @ embedded
    gates += weights["gate_bias"]
    recurrent = np.empty_like(gates)
    state_mask = (inputs != EOS_ID).astype(gates.dtype)
    prev_states, states = np.empty((2, *embedded.shape), gates.dtype)
    for t in range(len(inputs)):
        state = np.multiply(state, state_mask[t], out=prev_states[t])
        hidden_proj = np.matmul(weights["recurrent"], state, out=recurrent[t])
        sigmoid_gates = gates[t, : 2 * HIDDEN_SIZE]
        candidate = gates[t, 2 * HIDDEN_SIZE :]
        sigmoid_gates[:] = 0.5 + 0.5 * np.tanh(
            0.5 * (sigmoid_gates + hidden_proj[: 2 * HIDDEN_SIZE])
        )
        np.tanh(
            candidate + sigmoid_gates[HIDDEN_SIZE:] * hidden_proj[2 * HIDDEN_SIZE :],
            out=candidate,
        )
        state = np.add(
            candidate, sigmoid_gates[:HIDDEN_SIZE] * (state - candidate), out=states[t]
        )
    return _ForwardCache(
        embedded, gates, recurrent[:, 2 * HIDDEN_SIZE :], prev_states, states
    )


def _predict(
    weights: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, list[slice], np.ndarray, np.ndarray, np.ndarray]:
    """Compute the class-factored softmax probabilities.

    Positions are sorted by target class, so each class needs only one matrix multiplication.
    Returns the sort order, each class's slice of it, the sorted hidden states, the class
    probabilities, and the member probabilities within each target's class.
    """
    classes = (targets.ravel() // MEMBERS).astype(np.uint8)
    order = classes.argsort(kind="stable")
    ends = np.bincount(classes, minlength=CLASSES).cumsum().tolist()
    spans = [slice(start, end) for start, end in zip([0, *ends], ends)]
    hidden = states.transpose(1, 0, 2).reshape(HIDDEN_SIZE, -1).take(order, axis=1)
    class_scores = weights["class"] @ hidden
    class_scores += weights["class_bias"]
    member_scores = np.empty((MEMBERS, len(order)), hidden.dtype)
    for span, matrix, bias in zip(spans, weights["member"], weights["member_bias"]):
        np.add(matrix @ hidden[:, span], bias, out=member_scores[:, span])
    for scores in (class_scores, member_scores):
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= 1 / scores.sum(axis=0)
    return order, spans, hidden, class_scores, member_scores


def _softmax_backward(
    weights: dict[str, np.ndarray],
    grads: dict[str, np.ndarray],
    states: np.ndarray,
    targets: np.ndarray,
    is_valid: np.ndarray,
) -> np.ndarray:
    """Write the output layer gradients to ``grads`` and return the hidden state gradients."""
    order, spans, hidden, d_class, d_member = _predict(weights, states, targets)
    target_ids = targets.ravel()[order]
    columns = np.arange(len(order))
    d_class[target_ids // MEMBERS, columns] -= 1
    d_member[target_ids % MEMBERS, columns] -= 1
    padding = np.flatnonzero(~is_valid.ravel()[order])
    d_class[:, padding] = d_member[:, padding] = 0

    grads["class"][:] = d_class @ hidden.T
    grads["class_bias"][:, 0] = d_class.sum(axis=1)
    d_hidden = weights["class"].T @ d_class
    for class_id, span in enumerate(spans):
        grads["member"][class_id] = d_member[:, span] @ hidden[:, span].T
        grads["member_bias"][class_id, :, 0] = d_member[:, span].sum(axis=1)
        d_hidden[:, span] += weights["member"][class_id].T @ d_member[:, span]
    columns[order] = np.arange(len(order))
    return d_hidden.take(columns.reshape(targets.shape), axis=1).transpose(1, 0, 2)
