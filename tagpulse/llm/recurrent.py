"""A bidirectional gated recurrent layer in numpy, with its gradient through time."""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def flip(x: np.ndarray) -> np.ndarray:
    """Inputs by time for both directions: the second one reads backwards."""
    return np.stack([x, x[::-1]])


def run_layer(gates: np.ndarray, mask: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States (direction, time, row, unit) and what the gradient needs.

    ``gates`` holds the inputs of the reset, update and new-state gates as
    (gate, direction, time, row, unit), ``mask`` (direction, time, row, 1) is 0
    at padding, and ``u`` (gate, direction, unit, unit) are the recurrent weights.
    """
    _, _, steps, rows, units = gates.shape
    h = np.zeros((2, rows, units), np.float32)
    states, memory = np.empty((2, steps, rows, units), np.float32), []
    for t in range(steps):
        r = sigmoid(gates[0][:, t] + h @ u[0])
        z = sigmoid(gates[1][:, t] + h @ u[1])
        q = h @ u[2]
        n = np.tanh(gates[2][:, t] + r * q)
        memory.append((h, r, z, q, n))
        h = (n + z * (h - n)) * mask[:, t]
        states[:, t] = h
    return states, memory


def layer_gradient(slope: np.ndarray, mask: np.ndarray, u: np.ndarray, memory: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``gates`` and ``u`` from those of the states."""
    steps = len(memory)
    d_gates = np.empty((3, *slope.shape), np.float32)
    d_u, back = np.zeros_like(u), np.zeros_like(slope[:, 0])
    turned = u.transpose(0, 1, 3, 2)
    for t in range(steps - 1, -1, -1):
        h, r, z, q, n = memory[t]
        d = (back + slope[:, t]) * mask[:, t]
        d_n = d * (1 - z) * (1 - n * n)
        d_z = d * (h - n) * z * (1 - z)
        d_r = d_n * q * r * (1 - r)
        d_q = d_n * r
        before = h.transpose(0, 2, 1)
        d_u += np.stack([before @ d_r, before @ d_z, before @ d_q])
        d_gates[:, :, t] = d_r, d_z, d_n
        back = d * z + d_r @ turned[0] + d_z @ turned[1] + d_q @ turned[2]
    return d_gates, d_u


def scan(tables: np.ndarray, codes: np.ndarray, u: np.ndarray, out: np.ndarray) -> np.ndarray:
    """``out`` of the states (time, row, column) for inputs that are rows of ``tables``, without keeping any state.

    ``tables`` holds gate inputs as (gate, direction, code, unit); its last code
    is padding.  Works on a few arrays that stay in the processor's cache.
    """
    steps, rows = codes.shape
    pad, units = tables.shape[2] - 1, tables.shape[3]
    half = np.array([0.5, 0.5, 1], np.float32)  # a sigmoid is half a tanh of half its input
    flat = (tables * half[:, None, None, None]).reshape(3, -1, units)
    u = u * half[:, None, None, None]
    both = np.stack([codes, codes[::-1] + pad + 1])
    mask = np.stack([codes, codes[::-1]])[..., None] != pad
    padded = ~mask.all(axis=(0, 2, 3))
    h = np.zeros((2, rows, units), np.float32)
    r, z, n, q = (np.empty_like(h) for _ in range(4))
    found = np.empty((2, steps, rows, out.shape[-1]), np.float32)
    for t in range(steps):
        at = both[:, t]
        for gate, x in ((0, r), (1, z)):
            np.matmul(h, u[gate], out=x)
            x += flat[gate].take(at, axis=0)
            np.tanh(x, out=x)
            x += 1
            x *= 0.5
        np.matmul(h, u[2], out=q)
        q *= r
        np.add(flat[2].take(at, axis=0), q, out=n)
        np.tanh(n, out=n)
        h -= n
        h *= z
        h += n
        if padded[t]:
            h *= mask[:, t]
        np.matmul(h, out, out=found[:, t])
    return found[0] + found[1][::-1]


class Adam:
    """Steps sized by each weight's own gradient history.

    Weights in ``tables`` share one size of step: otherwise an entry seen once
    would move as far as one seen in every batch, and rare words would be learnt by heart.
    """

    def __init__(self, params: Params, rate: float, tables: tuple[str, ...] = ()):
        self.params, self.rate, self.tables, self.step = params, rate, tables, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros(1, np.float32) if k in tables else np.zeros_like(v) for k, v in params.items()}

    def update(self, slopes: Params, rate: float = 1.0) -> None:
        self.step += 1
        size = np.sqrt(sum(float((g * g).sum()) for g in slopes.values()))
        for k, g in slopes.items():
            g = g * min(1.0, 1.0 / max(size, 1e-12))
            square = (g * g).max() if k in self.tables else g * g
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (square - self.square[k])
            fixed = self.mean[k] / (1 - 0.9**self.step)
            self.params[k] -= rate * self.rate * fixed / (np.sqrt(self.square[k] / (1 - 0.99**self.step)) + 1e-8)
