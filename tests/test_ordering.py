import random

import pytest
from pyspark.sql import functions as F

from roomsafe.functions import ordering


def brute(rows):
    out, total = {}, 0
    for k, v in sorted(rows):
        total += v
        out[k] = total
    return out


@pytest.mark.parametrize("limit", [ordering.SINGLE_WINDOW_ROWS, 2])
def test_running_total_with_sparse_ids(spark, monkeypatch, limit):
    monkeypatch.setattr(ordering, "SINGLE_WINDOW_ROWS", limit)
    rng = random.Random(5)
    # Ids spread over the whole 63-bit range, so nearly every id is its own range.
    keys = rng.sample(range(1, 1 << 62), 50) + list(range(1000, 1020))
    rows = [(k, rng.randint(-3, 9)) for k in keys]
    df = spark.createDataFrame(rows, "k BIGINT, v BIGINT")
    got = {r.k: r.t for r in ordering.running_total(df, "k", F.col("v"), "t").collect()}
    assert got == brute(rows)


def test_running_total_within_groups(spark):
    rows = [(g, k, 1) for g in ("a", "b") for k in range(1, 200_000, 7919)]
    df = spark.createDataFrame(rows, "g STRING, k BIGINT, v BIGINT")
    got = {(r.g, r.k): r.t for r in ordering.running_total(df, "k", F.col("v"), "t", by=["g"]).collect()}
    want = {(g, k): i + 1 for g in ("a", "b") for i, k in enumerate(range(1, 200_000, 7919))}
    assert got == want
