"""Links of vectors whose cosine lies close to the threshold, against products in double precision. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from panelforge.llm.embedding_dedup import ROUNDING, linked_pairs, quantise


@pytest.mark.parametrize("size", [3, 64, 1024, 1500])
def test_pairs_close_to_the_threshold(size):
    rng = np.random.default_rng(size)
    base = rng.normal(size=(300, size))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=(300, size))
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = 0.9 + np.resize([1e-3, -1e-3, 1e-6, -1e-6, 1e-9, -1e-9], 300)[:, None]
    other = (cosine * base + np.sqrt(1 - cosine**2) * aside) * rng.lognormal(0, 5, (300, 1))
    left, right = linked_pairs(base, other, 0.9)
    exact = base @ (other / np.linalg.norm(other, axis=1, keepdims=True)).T
    assert set(zip(left, right)) == set(zip(*np.nonzero(exact >= 0.9)))
    assert (exact.diagonal() >= 0.9).sum() == 150


@pytest.mark.parametrize("size", [64, 1024])
def test_error_stays_within_its_bound(size):
    unit = np.random.default_rng(1).normal(size=(400, size))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    small, scale, rest = quantise(unit)
    sums = small.astype(np.float32) @ small.astype(np.float32).T
    assert (sums == small.astype(np.int64) @ small.astype(np.int64).T).all()
    near = sums * scale.astype(np.float32)[:, None] * scale.astype(np.float32)
    bound = rest[:, None] * (1 + 2 * rest) + rest * (1 + rest[:, None]) + ROUNDING
    assert (np.abs(near - unit @ unit.T) <= bound).all()
