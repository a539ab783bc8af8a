"""A small bidirectional LSTM in numpy that labels every item of a sequence."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    weights: Weights = {"out": np.zeros(2 * n_hidden), "bias": np.zeros(1)}
    for way in ("forth", "back"):
        weights[f"{way}_in"] = rng.normal(size=(n_inputs, 4 * n_hidden)) / np.sqrt(n_inputs)
        weights[f"{way}_state"] = rng.normal(size=(n_hidden, 4 * n_hidden)) / np.sqrt(n_hidden)
        weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], n_hidden)  # remember at first
    return weights


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side, ``(step, sequence, input)``, and which steps are real."""
    steps = max(map(len, rows))
    out = np.zeros((steps, len(rows), rows[0].shape[1]), rows[0].dtype)
    real = np.zeros((steps, len(rows), 1), rows[0].dtype)
    for k, row in enumerate(rows):
        out[: len(row), k] = row
        real[: len(row), k] = 1
    return out, real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(x: np.ndarray, real: np.ndarray, weights: Weights, way: str, keep: list | None = None) -> np.ndarray:
    """Hidden states of one direction; ``keep`` collects what ``_unrun`` needs."""
    w_state = weights[f"{way}_state"]
    inputs = x @ weights[f"{way}_in"] + weights[f"{way}_bias"]
    hidden = cell = np.zeros((x.shape[1], len(w_state)), inputs.dtype)
    states = np.empty((len(x), *hidden.shape), inputs.dtype)
    for t in range(len(x)) if way == "forth" else reversed(range(len(x))):
        z = inputs[t] + hidden @ w_state
        gates = _sigmoid(z)
        take, remember, show, _ = np.split(gates, 4, axis=1)
        new = np.tanh(np.split(z, 4, axis=1)[3])
        after = remember * cell + take * new
        squashed = np.tanh(after)
        if keep is not None:
            keep.append((t, hidden, cell, take, remember, show, new, squashed))
        # Past the end of a sequence its state stays as it was.
        cell = real[t] * after + (1 - real[t]) * cell
        hidden = real[t] * show * squashed + (1 - real[t]) * hidden
        states[t] = hidden
    return states


def _unrun(x: np.ndarray, real: np.ndarray, weights: Weights, way: str, keep: list, d_states: np.ndarray) -> Weights:
    """Gradients of one direction's weights, given those of its hidden states."""
    w_state = weights[f"{way}_state"]
    d_inputs = np.zeros((*x.shape[:2], w_state.shape[1]), x.dtype)
    d_w_state = np.zeros_like(w_state)
    d_hidden = d_cell = np.zeros_like(d_states[0])
    for t, hidden, cell, take, remember, show, new, squashed in reversed(keep):
        d_hidden = d_hidden + d_states[t]
        d_after = real[t] * (d_cell + d_hidden * show * (1 - squashed**2))
        d_show = real[t] * d_hidden * squashed
        d_z = np.concatenate(
            [
                d_after * new * take * (1 - take),
                d_after * cell * remember * (1 - remember),
                d_show * show * (1 - show),
                d_after * take * (1 - new**2),
            ],
            axis=1,
        )
        d_inputs[t] = d_z
        d_w_state += hidden.T @ d_z
        d_cell = d_after * remember + (1 - real[t]) * d_cell
        d_hidden = d_z @ w_state.T + (1 - real[t]) * d_hidden
    flat = d_inputs.reshape(-1, d_inputs.shape[2])
    return {f"{way}_in": x.reshape(len(flat), -1).T @ flat, f"{way}_state": d_w_state, f"{way}_bias": flat.sum(0)}


def scores(rows: list[np.ndarray], weights: Weights) -> list[np.ndarray]:
    """For each sequence the probability of the label at every item."""
    x, real = padded(rows)
    both = np.concatenate([_run(x, real, weights, "forth"), _run(x, real, weights, "back")], axis=2)
    found = _sigmoid(both @ weights["out"] + weights["bias"])
    return [found[: len(row), k] for k, row in enumerate(rows)]


def loss_gradient(rows: list[np.ndarray], labels: list[np.ndarray], weights: Weights) -> tuple[float, Weights]:
    """Mean log loss over all items of the sequences, and its gradient."""
    x, real = padded(rows)
    wanted, _ = padded([np.asarray(y, x.dtype)[:, None] for y in labels])
    kept: dict[str, list] = {"forth": [], "back": []}
    both = np.concatenate([_run(x, real, weights, way, kept[way]) for way in kept], axis=2)
    found = _sigmoid(both @ weights["out"] + weights["bias"])[:, :, None]
    n = real.sum()
    loss = -(real * np.log(np.where(wanted > 0, found, 1 - found) + 1e-12)).sum() / n
    error = real * (found - wanted) / n
    gradient = {"out": (both * error).sum((0, 1)), "bias": error.sum(keepdims=True).ravel()}
    for way, d_states in zip(kept, np.split(error * weights["out"], 2, axis=2)):
        gradient |= _unrun(x, real, weights, way, kept[way], d_states)
    return float(loss), gradient


def fit(
    rows: list[np.ndarray], labels: list[np.ndarray], *, n_hidden: int = 16, epochs: int = 20, batch: int = 32, seed: int = 0
) -> Weights:
    """Train on labelled sequences with Adam."""
    rng = np.random.default_rng(seed)
    weights = {k: w.astype(np.float32) for k, w in new_weights(rows[0].shape[1], n_hidden, rng).items()}
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    step = 0
    for _ in range(epochs):
        # Sequences of like length share a batch, batches come in random order.
        order = np.argsort([len(row) * rng.uniform(0.8, 1.25) for row in rows])
        for start in rng.permutation(np.arange(0, len(rows), batch)):
            picked = order[start : start + batch]
            _, gradient = loss_gradient([rows[i] for i in picked], [labels[i] for i in picked], weights)
            step += 1
            for k, g in gradient.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                weights[k] -= 0.01 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return weights
