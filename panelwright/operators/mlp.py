"""The small feed-forward regressor, as NumPy kernels run inside Spark tasks.

8 inputs -> 64 -> 32 -> 1, ReLU after each hidden layer and inverted dropout
(keep probability 0.8, kept units scaled by 1/0.8) while training; mean squared
error; Adam with bias correction. Initial weights and biases are uniform on
+-1/sqrt(fan_in). Parameters travel as one flat float64 vector in the order
w1, b1, w2, b2, w3, b3 (weights row-major, shape (out, in)).

Prediction accumulates each unit's inputs in a fixed order, vectorised over
rows, so a row's prediction does not depend on which other rows share its batch.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

LAYER_SIZES = (8, 64, 32, 1)


def tensor_shapes(sizes: tuple[int, ...] = LAYER_SIZES) -> list[tuple[str, tuple[int, ...]]]:
    shapes = []
    for i in range(1, len(sizes)):
        shapes.append((f"w{i}", (sizes[i], sizes[i - 1])))
        shapes.append((f"b{i}", (sizes[i],)))
    return shapes


def parameter_count(sizes: tuple[int, ...] = LAYER_SIZES) -> int:
    return sum(int(np.prod(s)) for _, s in tensor_shapes(sizes))


def unpack(flat: np.ndarray, sizes: tuple[int, ...] = LAYER_SIZES) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for name, shape in tensor_shapes(sizes):
        n = int(np.prod(shape))
        out[name] = flat[pos:pos + n].reshape(shape)
        pos += n
    return out


def init_params(seed: int, sizes: tuple[int, ...] = LAYER_SIZES) -> np.ndarray:
    rng = np.random.default_rng([seed, 0x5EED])
    parts = []
    for name, shape in tensor_shapes(sizes):
        fan_in = shape[1] if name.startswith("w") else sizes[int(name[1:]) - 1]
        bound = 1.0 / np.sqrt(fan_in)
        parts.append(rng.uniform(-bound, bound, size=shape).ravel())
    return np.concatenate(parts)


# Rows predicted at a time, so that what lies between two layers stays in the CPU's cache.
PREDICTED_ROWS = 1024


def predict(flat: np.ndarray, x: np.ndarray, sizes: tuple[int, ...] = LAYER_SIZES) -> np.ndarray:
    """Forward pass with dropout off; ``x`` is (rows, inputs)."""
    p = unpack(np.asarray(flat, dtype=np.float64), sizes)
    x = np.asarray(x, dtype=np.float64)
    layers = len(sizes) - 1
    out = np.empty(x.shape[0])
    for start in range(0, x.shape[0], PREDICTED_ROWS):
        h = np.ascontiguousarray(x[start:start + PREDICTED_ROWS].T)
        for i in range(1, layers + 1):
            w, b = p[f"w{i}"], p[f"b{i}"]
            acc = np.repeat(b[:, None], h.shape[1], axis=1)
            term = np.empty_like(acc)
            for k in range(w.shape[1]):
                np.multiply(w[:, k:k + 1], h[k], out=term)
                acc += term
            h = np.maximum(acc, 0.0, out=acc) if i < layers else acc
        out[start:start + PREDICTED_ROWS] = h[0]
    return out


@dataclass
class AdamState:
    params: np.ndarray
    m: np.ndarray
    v: np.ndarray
    step: int = 0

    @classmethod
    def fresh(cls, params: np.ndarray) -> AdamState:
        return cls(params.copy(), np.zeros_like(params), np.zeros_like(params), 0)


@dataclass
class Hyper:
    lr: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    dropout: float = 0.2


@functools.lru_cache(maxsize=8)
def _layout(sizes: tuple[int, ...]) -> tuple[tuple[int, int, tuple[int, ...]], ...]:
    out, pos = [], 0
    for _, shape in tensor_shapes(sizes):
        n = int(np.prod(shape))
        out.append((pos, pos + n, shape))
        pos += n
    return tuple(out)


def _views(flat: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    return [flat[a:b].reshape(shape) for a, b, shape in _layout(sizes)]


def _loss_and_grad_into(p: list[np.ndarray], g: list[np.ndarray], x: np.ndarray,
                        y: np.ndarray, rng: np.random.Generator, keep: float) -> float:
    """Loss of one mini-batch; its gradient is written into the views ``g``
    (same order as ``p``: w1, b1, w2, b2, ...)."""
    layers = len(p) // 2
    acts, pre, masks = [x], [], []
    h = x
    for i in range(layers):
        z = h @ p[2 * i].T
        z += p[2 * i + 1]
        if i < layers - 1:
            pre.append(z)
            a = np.maximum(z, 0.0)
            if keep < 1.0:
                mask = rng.random(a.shape) < keep
                mask = mask * (1.0 / keep)
                a *= mask
            else:
                mask = None
            masks.append(mask)
            acts.append(a)
            h = a
        else:
            h = z
    err = h[:, 0] - y
    loss = float(err @ err) / y.shape[0]
    d = (err * (2.0 / y.shape[0]))[:, None]
    for i in range(layers - 1, -1, -1):
        np.matmul(d.T, acts[i], out=g[2 * i])
        d.sum(axis=0, out=g[2 * i + 1])
        if i > 0:
            d = d @ p[2 * i]
            if masks[i - 1] is not None:
                d *= masks[i - 1]
            d *= pre[i - 1] > 0.0
    return loss


def _loss_and_grad(flat: np.ndarray, x: np.ndarray, y: np.ndarray,
                   rng: np.random.Generator, keep: float,
                   sizes: tuple[int, ...]) -> tuple[float, np.ndarray]:
    grad = np.empty_like(flat)
    loss = _loss_and_grad_into(_views(flat, sizes), _views(grad, sizes), x, y, rng, keep)
    return loss, grad


def adam_update(state: AdamState, grad: np.ndarray, hp: Hyper,
                scratch: tuple[np.ndarray, np.ndarray] | None = None) -> None:
    """One Adam step with bias correction, in place."""
    t1, t2 = scratch if scratch is not None else (np.empty_like(grad), np.empty_like(grad))
    state.step += 1
    state.m *= hp.beta1
    np.multiply(grad, 1.0 - hp.beta1, out=t1)
    state.m += t1
    state.v *= hp.beta2
    np.multiply(grad, grad, out=t1)
    t1 *= 1.0 - hp.beta2
    state.v += t1
    bias1 = 1.0 - hp.beta1 ** state.step
    bias2 = 1.0 - hp.beta2 ** state.step
    np.sqrt(state.v, out=t1)
    t1 *= 1.0 / np.sqrt(bias2)
    t1 += hp.eps
    np.divide(state.m, t1, out=t2)
    t2 *= hp.lr / bias1
    state.params -= t2


def train_epoch(state: AdamState, x: np.ndarray, y: np.ndarray, batch_size: int,
                hp: Hyper, rng: np.random.Generator,
                sizes: tuple[int, ...] = LAYER_SIZES, total: float = 0.0) -> tuple[float, int]:
    """One pass over (x, y) in the given row order, one Adam step per batch of
    ``batch_size`` (the last may be smaller). Returns (sum of batch losses, added to
    ``total``, number of batches). Parameters are updated in place through fixed views."""
    keep = 1.0 - hp.dropout
    p = _views(state.params, sizes)
    grad = np.empty_like(state.params)
    g = _views(grad, sizes)
    scratch = (np.empty_like(grad), np.empty_like(grad))
    x = np.ascontiguousarray(x, dtype=np.float64)
    y = np.ascontiguousarray(y, dtype=np.float64)
    batches = 0
    for start in range(0, x.shape[0], batch_size):
        loss = _loss_and_grad_into(p, g, x[start:start + batch_size],
                                   y[start:start + batch_size], rng, keep)
        adam_update(state, grad, hp, scratch)
        total += loss
        batches += 1
    return total, batches


def train_epoch_together(start: AdamState, rows: list[tuple[np.ndarray, np.ndarray]], batch_size: int,
                         hp: Hyper, rngs: list[np.random.Generator],
                         sizes: tuple[int, ...] = LAYER_SIZES) -> list[tuple[AdamState, float, int]]:
    """``train_epoch`` from ``start`` over each (x, y) of ``rows`` on its own, with the same
    results: per (x, y) its state, sum of batch losses and number of batches.

    A step on one small batch is mostly the cost of calling NumPy, so each call serves the
    same step of all of them, as far as all have whole batches."""
    n, keep = len(rows), 1.0 - hp.dropout
    common = min(len(y) for _, y in rows) // batch_size if n > 1 and keep < 1.0 else 0
    state = AdamState(*(np.repeat(a[None], n, axis=0) for a in (start.params, start.m, start.v)), start.step)
    totals = _steps_together(state, rows, common, batch_size, hp, rngs, sizes) if common else [0.0] * n
    done = []
    for k, (x, y) in enumerate(rows):
        own = AdamState(state.params[k], state.m[k], state.v[k], state.step)
        total, batches = train_epoch(own, x[common * batch_size:], y[common * batch_size:], batch_size, hp,
                                     rngs[k], sizes, totals[k])
        done.append((own, total, common + batches))
    return done


def _steps_together(state: AdamState, rows: list[tuple[np.ndarray, np.ndarray]], steps: int, batch_size: int,
                    hp: Hyper, rngs: list[np.random.Generator], sizes: tuple[int, ...]) -> list[float]:
    """The first ``steps`` whole batches of all ``rows``; ``state`` has a line for each."""
    n, keep, layers, hidden = len(rows), 1.0 - hp.dropout, len(sizes) - 1, sizes[1:-1]
    grad = np.empty_like(state.params)
    p, g = ([flat[:, a:b].reshape(n, *shape) for a, b, shape in _layout(sizes)] for flat in (state.params, grad))
    scratch = (np.empty_like(grad), np.empty_like(grad))
    # Random numbers are drawn for all hidden layers at once, then become the factors of
    # dropout and ReLU.
    drawn = np.empty((n, batch_size * sum(hidden)))
    ends = np.cumsum([0, *(batch_size * h for h in hidden)])
    factor = [drawn[:, a:b].reshape(n, batch_size, h) for a, b, h in zip(ends, ends[1:], hidden)]
    out = [np.empty((n, batch_size, h)) for h in sizes[1:]]
    back = [np.empty((n, batch_size, h)) for h in hidden]
    x = np.stack([x[:steps * batch_size].reshape(steps, batch_size, -1) for x, _ in rows], axis=1)
    y = np.stack([y[:steps * batch_size].reshape(steps, batch_size) for _, y in rows], axis=1)
    totals = [0.0] * n
    for step in range(steps):
        for rng, into in zip(rngs, drawn):
            rng.random(out=into)
        acts = [x[step]]
        for i in range(layers):
            np.matmul(acts[i], p[2 * i].swapaxes(1, 2), out=out[i])
            out[i] += p[2 * i + 1][:, None, :]
            if i < layers - 1:
                np.multiply((factor[i] < keep) & (out[i] > 0.0), 1.0 / keep, out=factor[i])
                out[i] *= factor[i]
            acts.append(out[i])
        err = out[-1][:, :, 0] - y[step]
        totals = [total + float(e @ e) / batch_size for total, e in zip(totals, err)]
        d = (err * (2.0 / batch_size))[:, :, None]
        for i in range(layers - 1, -1, -1):
            np.matmul(d.swapaxes(1, 2), acts[i], out=g[2 * i])
            d.sum(axis=1, out=g[2 * i + 1])
            if i > 0:
                d = np.matmul(d, p[2 * i], out=back[i - 1])
                d *= factor[i - 1]
        adam_update(state, grad, hp, scratch)
    return totals
