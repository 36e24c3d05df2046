"""Running totals and consecutive positions without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the id ranges totalled independently before offsets are added.
BUCKET_WIDTH = 1 << 16
# Most ranges whose offsets one ungrouped window may order.
SINGLE_WINDOW_ROWS = 1 << 20


def running_total(
    df: DataFrame, order_col: str, value: Column, name: str, by: list[str] | None = None, width: int = BUCKET_WIDTH
) -> DataFrame:
    """Add the inclusive running sum of ``value`` in ascending ``order_col`` within groups ``by``.

    ``order_col`` values are unique within a group.

    Rows are summed within ranges of ``order_col`` (a window partitioned by
    range, each holding at most ``width`` distinct values), and each range
    is offset by the total of all earlier ranges, taken from a per-range
    table.  Sparse orderings such as microsecond timestamps take a wider
    ``width`` so that the per-range table stays small.  Without ``by`` the
    per-range table is ordered as a whole; when it is too large for one
    window (very sparse ids) its offsets are themselves a running total over
    wider ranges.
    """
    by = by or []
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / width)).withColumn("_v", value.cast("bigint"))
    sums = b.groupBy(*by, "_bucket").agg(F.sum("_v").alias("_n"))
    if not by and sums.count() > SINGLE_WINDOW_ROWS:
        ranges = sums.select(F.col("_bucket").alias("_b0"), F.col("_n").alias("_n0"))
        offsets = running_total(ranges, "_b0", F.col("_n0"), "_c0", width=width).select(
            F.col("_b0").alias("_bucket"), (F.col("_c0") - F.col("_n0")).alias("_offset")
        )
    else:
        earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sums.select(*by, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.sum("_v").over(Window.partitionBy(*by, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0))
    return (
        b.withColumn("_local", local)
        .join(offsets, [*by, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset", "_v")
    )


def consecutive_positions(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """Add 1-based positions of rows in ascending ``order_col`` (values unique)."""
    return running_total(df, order_col, F.lit(1), name)
