"""The counts drawn for the shuffle follow the hypergeometric law at every size."""

import math

import numpy as np

from tessera.llm.sharding import communication_matrix, hypergeometric


def test_small_counts_have_their_exact_chances():
    draw, n = np.random.default_rng(3), 20_000
    for good, bad, taken in ((5, 7, 4), (1, 30, 10), (6, 2, 5)):
        found = np.bincount([hypergeometric(draw, good, bad, taken) for _ in range(n)], minlength=taken + 1) / n
        want = [math.comb(good, k) * math.comb(bad, taken - k) / math.comb(good + bad, taken) for k in range(taken + 1)]
        assert np.allclose(found, want, atol=0.02)
    assert [hypergeometric(draw, *case) for case in ((0, 5, 3), (5, 0, 3), (5, 5, 0), (5, 5, 10))] == [0, 3, 0, 5]


def test_mean_and_variance_beyond_a_billion_rows():
    good, bad, taken = 3 * 10**9, 7 * 10**9, 10**8
    draw = np.random.default_rng(4)
    found = np.array([hypergeometric(draw, good, bad, taken) for _ in range(400)], float)
    total = good + bad
    variance = taken * (good / total) * (bad / total) * (total - taken) / (total - 1)
    assert abs(found.mean() - taken * good / total) < 4 * (variance / 400) ** 0.5
    assert 0.75 < found.var() / variance < 1.3


def test_matrix_keeps_every_row():
    blocks = [5_000_000_000, 0, 17, 2_000_000_003]
    matrix = communication_matrix(blocks, 7, 1)
    assert matrix.sum(1).tolist() == blocks and np.ptp(matrix.sum(0)) <= 1 and (matrix >= 0).all()
