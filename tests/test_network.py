"""The network kernels: gradients against finite differences, the prediction
formula, and learning a planted non-linear relation."""

import tracemalloc

import numpy as np

from panelwright.operators.mlp import (
    AdamState,
    Hyper,
    _loss_and_grad,
    init_params,
    parameter_count,
    predict,
    train_epoch,
    train_epoch_together,
    unpack,
)


def test_parameter_count():
    assert parameter_count() == 2689


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(16, 8)), rng.normal(size=16)
    p = init_params(3)
    no_dropout = np.random.default_rng(1)
    _, grad = _loss_and_grad(p, x, y, no_dropout, 1.0, (8, 64, 32, 1))
    eps = 1e-6
    for i in rng.choice(len(p), size=40, replace=False):
        up, down = p.copy(), p.copy()
        up[i] += eps
        down[i] -= eps
        lu, _ = _loss_and_grad(up, x, y, no_dropout, 1.0, (8, 64, 32, 1))
        ld, _ = _loss_and_grad(down, x, y, no_dropout, 1.0, (8, 64, 32, 1))
        assert abs((lu - ld) / (2 * eps) - grad[i]) < 1e-5 * max(1.0, abs(grad[i]))


def test_predict_is_the_layer_formula():
    rng = np.random.default_rng(2)
    p = init_params(7)
    x = rng.normal(size=(50, 8))
    t = unpack(p)
    h1 = np.maximum(x @ t["w1"].T + t["b1"], 0)
    h2 = np.maximum(h1 @ t["w2"].T + t["b2"], 0)
    want = (h2 @ t["w3"].T + t["b3"])[:, 0]
    np.testing.assert_allclose(predict(p, x), want, rtol=1e-10, atol=1e-12)


def test_prediction_does_not_depend_on_batch_mates():
    rng = np.random.default_rng(3)
    p = init_params(1)
    x = rng.normal(size=(33, 8))
    whole = predict(p, x)
    one_by_one = np.array([predict(p, x[i:i + 1])[0] for i in range(33)])
    assert np.array_equal(whole, one_by_one)


def test_prediction_needs_little_memory_for_many_rows():
    x = np.random.default_rng(5).normal(size=(100_000, 8))
    tracemalloc.start()
    predict(init_params(1), x)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * x.nbytes


def test_initial_weights_within_fan_in_bound():
    t = unpack(init_params(11))
    assert np.abs(t["w1"]).max() <= 1 / np.sqrt(8)
    assert np.abs(t["w2"]).max() <= 1 / np.sqrt(64)
    assert np.abs(t["b3"]).max() <= 1 / np.sqrt(32)


def test_trained_side_by_side_as_alone():
    rng = np.random.default_rng(6)
    rows = [(rng.normal(size=(n, 8)), rng.normal(size=n)) for n in (70, 20, 101)]
    for some in (rows, rows[::2], rows[:1]):
        start = AdamState.fresh(init_params(2))
        together = train_epoch_together(start, some, 32, Hyper(), [np.random.default_rng(k) for k in range(len(some))])
        for k, ((x, y), (state, loss, batches)) in enumerate(zip(some, together)):
            alone = AdamState.fresh(init_params(2))
            assert train_epoch(alone, x, y, 32, Hyper(), np.random.default_rng(k)) == (loss, batches)
            np.testing.assert_array_equal(state.params, alone.params)
            assert state.step == alone.step


def test_learns_a_planted_nonlinear_relation():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 8))
    y = np.sin(x[:, 0]) + 0.5 * x[:, 1] ** 2 - x[:, 2] * x[:, 3]
    state = AdamState.fresh(init_params(5))
    hp = Hyper(lr=3e-3, dropout=0.0)
    for epoch in range(30):
        order = rng.permutation(len(y))
        train_epoch(state, x[order], y[order], 32, hp, rng)
    pred = predict(state.params, x)
    r2 = 1 - np.mean((pred - y) ** 2) / np.var(y)
    assert r2 > 0.9
