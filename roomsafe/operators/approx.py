"""Sketch-based aggregates for the large facts.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, the Apache
DataSketches HLL).  A sketch stays a short exact list while its group is
small and becomes a fixed array of 2^lg_k four-bit registers only when the
group grows, so many small groups stay cheap; sketches merge map-side, so a
group's shuffle is one sketch per partition whatever its size.  The relative
standard error is about 1.04 / sqrt(2^lg_k).  Small groups, where any
relative error would be a visible miscount, are recounted exactly; only
their rows are shuffled a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsafe.functions.health import health_rows, valid_declarations
from roomsafe.functions.timecols import month_start
from roomsafe.session import spread
from roomsafe.sources import Tables

# Sketch size (log2 of the register count) for per-room monthly attendees: ~0.8 % standard error.
ATTENDEE_LG_K = 14
# Sketch size for daily declarers, a few hundred groups a year: ~0.4 % standard error.
DECLARER_LG_K = 16
# Groups whose estimate falls below this are counted exactly.
EXACT_BELOW = 200


def distinct_count(df: DataFrame, keys: list[str], col: str, name: str, lg_k: int = ATTENDEE_LG_K) -> DataFrame:
    """Estimated distinct ``col`` per ``keys``; exact for groups estimated below ``EXACT_BELOW``."""
    est = df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).alias("_est"))
    small = est.filter(F.col("_est") < EXACT_BELOW).select(*keys)
    exact = (
        df.join(small, keys, "left_semi")
        .select(*keys, col)
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("_exact"))
    )
    return est.join(exact, keys, "left").select(
        *keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias(name)
    )


def approx_distinct_attendees_monthly(tables: Tables) -> DataFrame:
    """Estimated distinct attendees per room and month, over all attendance rows."""
    att = tables.attendance.select("eid", "floor", "room", month_start(F.col("date")).alias("month"))
    return distinct_count(att, ["floor", "room", "month"], "eid", "distinct_attendees")


def approx_daily_declarers(tables: Tables) -> DataFrame:
    """Estimated distinct people with a valid declaration per date.

    Any valid declaration gives its person a health row that day, so the
    sketch reads valid declarations directly and skips resolving which
    declaration wins.
    """
    decl = valid_declarations(tables.health_declarations, tables.employees).select("eid", "date")
    return distinct_count(decl, ["date"], "eid", "people", lg_k=DECLARER_LG_K)


def approx_temperature_quantiles(tables: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of health-row temperatures per department and month.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    returns values present in the data, with rank error at most n / accuracy.
    A department's month is summarised in one place, as merging many summaries
    of it takes longer than reading its rows.
    """
    staff = spread(tables.employees.select("eid"), "eid")
    h = health_rows(tables.health_declarations, staff).join(tables.employees.select("eid", "did"), "eid")
    by_month = spread(h.select("did", month_start(F.col("date")).alias("month"), "temp"), "did", "month")
    return by_month.groupBy("did", "month").agg(
        F.count("*").alias("n"),
        F.percentile_approx("temp", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("q"),
    ).select(
        "did",
        "month",
        "n",
        F.col("q")[0].cast("double").alias("median"),
        F.col("q")[1].cast("double").alias("p95"),
    )


def approx_heavy_rooms(tables: Tables, share: float = 0.0075) -> DataFrame:
    """Rooms holding at least ``share`` of all attendance rows, with their row counts.

    The key space (rooms) is small, so map-side partial counts already bound
    the shuffle to rooms x partitions rows and the counts are exact; the
    threshold sits between the must-report and must-not-report shares.
    """
    per_room = tables.attendance.groupBy("floor", "room").agg(F.count("*").alias("rows"))
    total = tables.attendance.agg(F.count("*").alias("total")).withColumn("k", F.lit(1))
    # The total is a one-row global aggregate.
    return (
        per_room.withColumn("k", F.lit(1))
        .join(F.broadcast(total), "k")
        .filter(F.col("rows") >= F.col("total") * F.lit(share))
        .select("floor", "room", "rows")
    )
