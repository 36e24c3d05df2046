"""Whitening against floating-point eigenvectors and exact sums, on small vectors made up for the tests."""

from fractions import Fraction

import numpy as np
import pytest

from roomsafe.llm.whitening import characteristic_polynomial, fit_whitening, largest_roots, primes_below, roots_above, whiten


def frame(spark, rows):
    return spark.createDataFrame([(n, None if v is None else [int(x) for x in v], "x") for n, v in rows], "vec_id long, v array<long>, deviation string")


def test_primes():
    assert [p for p, _ in zip(primes_below(100), range(5))] == [97, 89, 83, 79, 73]
    assert next(primes_below(1 << 31)) == 2**31 - 1


def test_the_polynomial_is_exact(spark):
    draw = np.random.default_rng(1)
    half = draw.integers(-(10**9), 10**9, (7, 5)).astype(object)
    matrix = half @ half.T  # rank 5 of 7
    got = characteristic_polynomial(spark, matrix)
    # Traces of powers give the same coefficients by Newton's identities.
    power, traces = np.eye(7, dtype=int).astype(object), []
    for _ in range(7):
        power = power @ matrix
        traces.append(int(power.trace()))
    sums = [Fraction(1)]
    for k in range(1, 8):
        sums.append(-sum(sums[k - i] * traces[i - 1] for i in range(1, k + 1)) / k)
    assert got == [int(c) for c in sums[::-1]]


def test_roots_are_counted_with_repeats():
    polynomial = [-12, 16, -7, 1]  # (x - 2)(x - 2)(x - 3)
    assert [roots_above(polynomial, t) for t in (0, 1, 2, 3)] == [3, 3, 1, 0]
    assert [round(r / 2**64, 12) for r in largest_roots(polynomial, 8)] == [3, 2, 2]


@pytest.mark.parametrize("shift", [0, 100_000, 10**12])
def test_components_equal_a_floating_point_solution(spark, shift):
    draw = np.random.default_rng(3)
    x = (draw.normal(size=(700, 12)) * np.arange(1, 13) ** 1.5 * 40).astype(np.int64) + shift
    rows = list(enumerate(x)) + [(5, x[5]), (None, x[9]), (-1, None), (-2, x[0][:4]), (-3, [])]
    vectors = frame(spark, rows)
    model = fit_whitening(vectors)
    got = whiten(vectors, model).collect()
    used = np.concatenate([x, x[[5, 9]]])
    n, centred = len(used), used - used.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == n * 8 and {r.n for r in got} == {n}
    assert model.variances == pytest.approx(values[::-1][:8], rel=1e-9)
    whitened = {k: np.array([r.whitened for r in sorted((r for r in got if r.component == k and r.vec_id is not None), key=lambda r: r.vec_id)]) for k in range(1, 9)}
    ordered = np.array([x[n] for n in sorted([*range(700), 5])])
    for k in range(1, 9):
        want = (ordered - used.mean(0)) @ directions[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(whitened[k] - want).max(), np.abs(whitened[k] + want).max()) < 1e-6
    totals = [sum(int(v) for v in column) for column in used.T]
    exact = {m: sum((n * int(v) - s) ** 2 for v, s in zip(x[m], totals)) for m in range(700)}
    assert all(int(r.deviation) == exact[r.vec_id] for r in got if r.vec_id is not None)
    assert sum(r.explained for r in got if r.vec_id == 1) == pytest.approx(values[::-1][:8].sum() / values.sum())
    assert got[0].identity_error < 1e-9


def test_equal_variances_give_directions_at_right_angles(spark):
    corners = [(n, [s * 10 if k == n % 3 else 0 for k in range(4)]) for n, s in enumerate([1, 1, 1, -1, -1, -1])]
    model = fit_whitening(frame(spark, corners))
    assert len(model.variances) == 3 and np.ptp(model.variances) < 1e-9
    assert np.abs(model.components.T @ model.components - np.eye(3)).max() < 1e-9


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [3, 4]), (2, [3, 4])]):
        vectors = frame(spark, rows)
        assert whiten(vectors, fit_whitening(vectors)).collect() == []


def test_huge_entries(spark):
    rows = [(n, [(-1) ** n * (2**63 - 1 - n), n]) for n in range(6)]
    vectors = frame(spark, rows)
    model = fit_whitening(vectors)
    assert len(model.variances) == 2 and whiten(vectors, model).count() == 12
