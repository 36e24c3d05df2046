"""Exact count of earlier rows holding a greater value, for every row of a large table.

For rows ordered by a unique ``order_col`` and carrying a ``value``, the count
for row r is ``#{q : order_q < order_r and value_q > value_r}``: how many rows
came first although their value is larger (requests received first although
made later).  A band join would be quadratic, so the count is split into three
exact parts over two bounded groupings:

* ``i``: the row's bucket by position in ``order_col`` order, exactly
  ``width`` rows per bucket;
* ``j``: the row's chunk by position in (``value``, ``order_col``) order,
  exactly ``width`` rows per chunk, so ``j`` never decreases as the value
  grows.

Then ``count(r) = row(r) + col(r) + grid(r)`` where

* ``row`` counts qualifying rows in r's own bucket (one pandas group),
* ``col`` counts qualifying rows of earlier buckets in r's own chunk (one
  pandas group),
* ``grid`` counts all rows of earlier buckets in later chunks, every one of
  which qualifies; it comes from a dense bucket-by-chunk table of counts with
  two windowed prefix sums.

A row of an earlier bucket in a later chunk has a strictly greater value: an
equal value would sort it after r by ``order_col``, which an earlier bucket
rules out.  Every group holds exactly ``width`` rows however skewed the
values are, and the grid has ``(n / width)^2`` cells, so ``width`` defaults to
``16 * sqrt(n)`` (at least ``MIN_WIDTH``): a grid of at most n / 256 cells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsafe.functions.ordering import BUCKET_WIDTH, consecutive_positions, running_total
from roomsafe.session import cut_lineage

# Smallest group size used when ``width`` is derived from the row count.
MIN_WIDTH = 1 << 14

# Width of the microsecond ranges in which distinct values are totalled (about 71 minutes).
VALUE_RANGE_MICROS = 1 << 32


def _greater_before(ranks: np.ndarray) -> np.ndarray:
    """For each position k, how many earlier positions hold a greater rank.

    Pairs are counted level by level as in a merge sort: at level L every
    block of ``2^(L+1)`` positions is split in halves, and each position of
    a right half counts the greater ranks of its left half with one sorted
    search for the whole level.  Each pair is counted once, at the level
    where the two positions first fall into different halves.
    """
    n = len(ranks)
    out = np.zeros(n, dtype=np.int64)
    if n < 2:
        return out
    ranks = ranks.astype(np.int64)
    span = int(ranks.max()) + 1
    idx = np.arange(n, dtype=np.int64)
    level = 0
    while (1 << level) < n:
        block = idx >> (level + 1)
        left = ((idx >> level) & 1) == 0
        keys = np.sort(block[left] * span + ranks[left])
        right = ~left
        qb = block[right] * span
        out[right] += np.searchsorted(keys, qb + (span - 1), "right") - np.searchsorted(keys, qb + ranks[right], "right")
        level += 1
    return out


def _within(*sort_cols: str):
    """pandas group function: per target row, rows earlier in ``sort_cols`` order with a greater value.

    Sorting by (batch, value) makes rows of one batch invisible to each
    other, since an earlier row of the same batch never has a greater value.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(sort_cols), kind="stable")
        ranks = np.unique(pdf["_val"].to_numpy(), return_inverse=True)[1]
        counts = _greater_before(ranks)
        keep = pdf["_target"].to_numpy(dtype=bool)
        return pd.DataFrame({"_k": pdf["_k"].to_numpy()[keep], "_n": counts[keep]})

    return run


def default_width(n: int) -> int:
    return max(MIN_WIDTH, int(math.ceil(16 * math.sqrt(max(n, 1)))))


def count_earlier_greater(
    df: DataFrame, order_col: str, value_col: str, target: str, name: str, width: int | None = None
) -> DataFrame:
    """Return ``(order_col, name)`` for the rows where ``target`` is true.

    ``order_col`` is a unique, non-NULL BIGINT; ``value_col`` is a non-NULL
    BIGINT (timestamps as microseconds).  ``name`` counts all rows of ``df``
    with a smaller ``order_col`` and a greater ``value_col``.
    """
    spark = df.sparkSession
    base = df.select(F.col(order_col).alias("_k"), F.col(value_col).alias("_val"), F.col(target).alias("_target"))
    n = base.count()
    w = width or default_width(n)
    blocks = max(1, -(-n // w))
    schema = "_k BIGINT, _n BIGINT"

    by_order = consecutive_positions(base, "_k", "_pos_k")
    # Position in (value, order) order: rows with a smaller value, plus equal values earlier in order.
    per_value = base.groupBy("_val").agg(F.count("*").alias("_c"))
    smaller = running_total(per_value, "_val", F.col("_c"), "_upto", width=VALUE_RANGE_MICROS).select(
        "_val", (F.col("_upto") - F.col("_c")).alias("_smaller")
    )
    ties = running_total(base.select("_k", "_val"), "_k", F.lit(1), "_tie", by=["_val"], width=BUCKET_WIDTH)
    # Read by four consumers below, so it is materialised once.
    placed = cut_lineage(
        by_order.join(ties.select("_k", "_tie"), "_k")
        .join(smaller, "_val")
        .select(
            "_k",
            "_val",
            "_target",
            ((F.col("_pos_k") - 1) / F.lit(w)).cast("bigint").alias("_i"),
            ((F.col("_smaller") + F.col("_tie") - 1) / F.lit(w)).cast("bigint").alias("_j"),
        )
    )
    row_part = placed.groupBy("_i").applyInPandas(_within("_k"), schema).withColumnRenamed("_n", "_row")
    col_part = placed.groupBy("_j").applyInPandas(_within("_i", "_val"), schema).withColumnRenamed("_n", "_col")

    cells = placed.groupBy("_i", "_j").agg(F.count("*").alias("_c"))
    grid = (
        spark.range(blocks * blocks)
        .select((F.col("id") / F.lit(blocks)).cast("bigint").alias("_i"), F.pmod(F.col("id"), F.lit(blocks)).alias("_j"))
        .join(cells, ["_i", "_j"], "left")
        .withColumn("_c", F.coalesce(F.col("_c"), F.lit(0)))
    )
    later_chunks = Window.partitionBy("_i").orderBy(F.col("_j").desc()).rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("_a", F.coalesce(F.sum("_c").over(later_chunks), F.lit(0)))
    earlier_buckets = Window.partitionBy("_j").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.select("_i", "_j", F.coalesce(F.sum("_a").over(earlier_buckets), F.lit(0)).alias("_grid"))

    return (
        placed.filter("_target")
        .select("_k", "_i", "_j")
        .join(grid, ["_i", "_j"])
        .join(row_part, "_k")
        .join(col_part, "_k")
        .select(F.col("_k").alias(order_col), (F.col("_row") + F.col("_col") + F.col("_grid")).cast("bigint").alias(name))
    )
