"""Boosted trees: accuracy on held-out rows, monotonic features, calibration."""

import numpy as np

from glossator.llm.boosted_trees import fit, fit_isotonic


def _made(n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    odds = 3 * x[:, 0] - 2 * np.abs(x[:, 1]) + x[:, 2] * (x[:, 0] > 0) + 1
    return x, (rng.random(n) < 1 / (1 + np.exp(-odds))).astype(float)


def test_held_out_accuracy_and_monotonic_feature():
    x, y = _made(4000, 1)
    free, held = fit(x, y), fit(x, y, monotone=(1, 0, 0, -1))
    test_x, test_y = _made(4000, 2)
    for model in (free, held):
        assert ((model.probability(test_x) > 0.5) == test_y).mean() > 0.83
    for f, sign in ((0, 1), (3, -1)):
        line = np.repeat(test_x[:200, None], 60, axis=1)
        line[:, :, f] = np.linspace(-4, 4, 60)
        steps = np.diff(held.log_odds(line.reshape(-1, 4)).reshape(200, 60), axis=1) * sign
        assert steps.min() >= -1e-12


def test_degenerate_inputs():
    x = np.ones((5, 2))
    assert np.allclose(fit(x, np.array([0, 1, 0, 1, 0.0])).probability(x), 0.4, atol=0.02)
    assert (fit(x, np.ones(5)).probability(x) > 0.99).all()
    assert (fit(x[:0], np.ones(0)).probability(x) == 0.5).all()
    assert fit(x, np.array([0, 1, 0, 1, 0.0])).probability(x[:0]).shape == (0,)


def test_isotonic_rises_and_keeps_the_mean():
    rng = np.random.default_rng(4)
    s = rng.random(500)
    y = (rng.random(500) < s**2).astype(float)
    at, share = fit_isotonic(s, y, np.ones(500))
    assert (np.diff(share) > 0).all() and (np.diff(at) > 0).all()
    assert abs(np.interp(0.9, at, share) - 0.81) < 0.15
