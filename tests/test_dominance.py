import random

import numpy as np
import pytest

from roomsafe.functions.dominance import _greater_before, count_earlier_greater
from roomsafe.plans import analytics as plans
from tests.compare import assert_same, duck


def brute(rows):
    return {
        k: sum(1 for k2, v2, _ in rows if k2 < k and v2 > v)
        for k, v, t in rows
        if t
    }


def test_greater_before_matches_pairs():
    rng = np.random.default_rng(7)
    for n in (0, 1, 2, 3, 5, 8, 17, 100):
        ranks = rng.integers(0, 6, size=n)
        want = [sum(1 for m in range(k) if ranks[m] > ranks[k]) for k in range(n)]
        assert _greater_before(ranks).tolist() == want


@pytest.mark.parametrize("width", [1, 2, 3, 7, 1000])
def test_count_earlier_greater_matches_brute_force(spark, width):
    rng = random.Random(11)
    # Sparse unique keys; values with many ties, one hot value, and negatives.
    keys = rng.sample(range(1, 10_000), 60)
    rows = []
    for k in keys:
        v = rng.choice([-5, 0, 0, 0, 3, 3, 9, 10**12, rng.randint(-100, 100)])
        rows.append((k, v, rng.random() < 0.6))
    df = spark.createDataFrame(rows, "k BIGINT, v BIGINT, t BOOLEAN")
    got = {r.k: r.n for r in count_earlier_greater(df, "k", "v", "t", "n", width=width).collect()}
    assert got == brute(rows)


def test_count_earlier_greater_all_equal_values(spark):
    rows = [(k, 42, True) for k in range(1, 30)]
    df = spark.createDataFrame(rows, "k BIGINT, v BIGINT, t BOOLEAN")
    got = {r.k: r.n for r in count_earlier_greater(df, "k", "v", "t", "n", width=4).collect()}
    assert got == {k: 0 for k in range(1, 30)}


def test_count_earlier_greater_reversed_order(spark):
    rows = [(k, 100 - k, True) for k in range(1, 25)]
    df = spark.createDataFrame(rows, "k BIGINT, v BIGINT, t BOOLEAN")
    got = {r.k: r.n for r in count_earlier_greater(df, "k", "v", "t", "n", width=5).collect()}
    assert got == {k: k - 1 for k in range(1, 25)}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_late_room_requests_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(plans.late_room_requests(spark, folder), duck(folder), plans.LATE_ROOM_REQUESTS_SQL)
