"""Blocks of design rows: their size, and their sums against the plain formulas."""

import pickle

import numpy as np
import pytest

from tabml.operators.gradient import _SCALARS, Block, partial_sums

ROWS, MODELS = 3000, 7


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    answers = [rng.integers(0, k, ROWS) / 3 - 1 for k in range(2, 32)]
    return np.column_stack([np.ones(ROWS), *answers, rng.normal(size=ROWS), rng.integers(0, 2, ROWS), rng.integers(0, 5, ROWS), rng.integers(1, 4, ROWS)])


def test_coded_answers_take_a_byte_each(rows):
    assert len(pickle.dumps(Block.of(rows))) < rows.nbytes / 4


@pytest.mark.parametrize("losses", [True, False])
def test_sums_match_the_formulas(rows, losses):
    x, y, g, n = rows[:, :-3], rows[:, -3, None], rows[:, -2, None], rows[:, -1, None]
    w, holdout = np.random.default_rng(6).normal(size=(x.shape[1], MODELS)) / 5, np.arange(MODELS) % 6 - 1
    got, d = partial_sums(Block.of(rows), w, holdout, losses), x.shape[1]
    z, train = x @ w, n * (g != holdout)
    p, held = 1 / (1 + np.exp(-z)), n - train
    gradients = [x.T @ ((p - y) * train * (y == c)) for c in (1, 0)]
    np.testing.assert_allclose(got[:2 * d * MODELS], np.concatenate([a.ravel() for a in gradients]), atol=1e-9)
    hit, loss, soft = p >= 0.5, -np.log(np.where(y == 1, p, 1 - p)), np.logaddexp(0, z) - y * z
    want = {"n1": train * y, "n0": train * (1 - y)}
    if losses:
        want |= {"nv": held, "nv1": held * y}
        for part, by in (("t", train), ("v", held)):
            want |= {f"loss_{part}": by * loss, f"sp_{part}": by * soft, f"tp_{part}": by * y * hit, f"fp_{part}": by * (1 - y) * hit, f"fn_{part}": by * y * ~hit}
    for name, sums in zip(_SCALARS, got[2 * d * MODELS:].reshape(-1, MODELS)):
        np.testing.assert_allclose(sums, want[name].sum(0) if name in want else 0, rtol=1e-8)
