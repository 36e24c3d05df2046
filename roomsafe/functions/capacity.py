"""Effective-dated room capacity from the capacity change log.

The capacity of a room on day ``d`` is the value of its log row with the
latest date on or before ``d``; rows sharing that date collapse to their
lowest non-NULL value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROOM = ["floor", "room"]


def capacity_by_day(capacity_updates: DataFrame) -> DataFrame:
    """One row per (floor, room, date) of the log with its capacity."""
    return capacity_updates.groupBy("floor", "room", "date").agg(F.min("new_cap").alias("capacity"))


def capacity_history(capacity_updates: DataFrame) -> DataFrame:
    """Capacity as validity ranges ``[valid_from, valid_to)`` per room.

    The window is partitioned by room over the compacted log, which holds a
    handful of rows per room, so no window partition grows with the facts.
    """
    w = Window.partitionBy(*ROOM).orderBy("date")
    return capacity_by_day(capacity_updates).select(
        "floor",
        "room",
        F.col("date").alias("valid_from"),
        F.lead("date").over(w).alias("valid_to"),
        "capacity",
    )


def capacity_as_of(capacity_updates: DataFrame, as_of: dt.date) -> DataFrame:
    """Capacity in force on one date: (floor, room, capacity, effective_date)."""
    day = F.lit(as_of).cast("date")
    return (
        capacity_by_day(capacity_updates.filter(F.col("date") <= day))
        .groupBy(*ROOM)
        .agg(
            F.max("date").alias("effective_date"),
            F.max_by("capacity", "date").alias("capacity"),
        )
        .select("floor", "room", "capacity", "effective_date")
    )


def latest_capacity(capacity_updates: DataFrame) -> DataFrame:
    """Capacity of the latest-dated log row of each room, whatever its date."""
    return (
        capacity_by_day(capacity_updates)
        .groupBy(*ROOM)
        .agg(F.max_by("capacity", "date").alias("capacity"))
    )


def capacity_on_days(room_days: DataFrame, capacity_updates: DataFrame) -> DataFrame:
    """Attach the capacity in force to distinct (floor, room, date) rows.

    Callers pass distinct room-days, never slot- or attendance-level rows, so
    the range join's size is bounded by rooms x days x changes per room and a
    hot slot cannot skew it.
    """
    h = capacity_history(capacity_updates).alias("h")
    d = room_days.alias("d")
    cond = (
        (F.col("d.floor") == F.col("h.floor"))
        & (F.col("d.room") == F.col("h.room"))
        & (F.col("d.date") >= F.col("h.valid_from"))
        & (F.col("h.valid_to").isNull() | (F.col("d.date") < F.col("h.valid_to")))
    )
    return d.join(h, cond, "left").select("d.*", F.col("h.capacity").alias("capacity"))


# Capacity validity ranges in SQL, as a CTE body over capacity_updates.
CAPACITY_HISTORY_SQL = """
SELECT floor, room, date AS valid_from,
       lead(date) OVER (PARTITION BY floor, room ORDER BY date) AS valid_to, capacity
FROM (SELECT floor, room, date, min(new_cap) AS capacity FROM capacity_updates GROUP BY floor, room, date)
"""
