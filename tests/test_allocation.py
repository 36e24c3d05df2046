import random

import pytest

from roomsafe.functions.allocation import allocate


def serial(needs, supply):
    """Requests in id order; each takes one unit of every resource it needs, or nothing."""
    left = dict(supply)
    out = {}
    by_req = {}
    for rid, res in needs:
        by_req.setdefault(rid, set()).add(res)
    for rid in sorted(by_req):
        want = by_req[rid]
        ok = all(left.get(r, 1) > 0 for r in want if r in left)
        if ok:
            for r in want:
                if r in left:
                    left[r] -= 1
        out[rid] = ok
    return out


def run(spark, needs, supply):
    n = spark.createDataFrame(needs, "request_id BIGINT, resource STRING")
    s = spark.createDataFrame(list(supply.items()) or [("none", 0)], "resource STRING, supply BIGINT")
    return {r.request_id: r.accepted for r in allocate(n, s).collect()}


def test_chain_where_a_later_request_wins(spark):
    # A wants hour 9, B wants 9 and 10, C wants 10: B loses to A, so C wins.
    needs = [(1, "h9"), (2, "h9"), (2, "h10"), (3, "h10")]
    assert run(spark, needs, {"h9": 1, "h10": 1}) == {1: True, 2: False, 3: True}


def test_long_alternating_chain(spark):
    # Request k needs hours k and k+1; every other request wins.
    needs = [(k, f"h{h}") for k in range(1, 16) for h in (k, k + 1)]
    supply = {f"h{h}": 1 for h in range(1, 17)}
    assert run(spark, needs, supply) == serial(needs, supply)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_random_requests_equal_serial(spark, seed):
    rng = random.Random(seed)
    resources = [f"r{i}" for i in range(8)]
    supply = {r: rng.choice([0, 1, 1, 2, 3]) for r in resources[:6]}  # r6 and r7 are unlimited
    ids = rng.sample(range(1, 1000), 40)
    needs = [(rid, r) for rid in ids for r in rng.sample(resources, rng.randint(1, 3))]
    needs += needs[:5]  # repeated rows
    assert run(spark, needs, supply) == serial(needs, supply)
