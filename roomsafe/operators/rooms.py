"""Room search and capacity views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsafe.functions.capacity import capacity_as_of as _capacity_as_of
from roomsafe.functions.capacity import capacity_history as _capacity_history
from roomsafe.functions.timecols import clock_seconds, end_hour, first_hour, with_hour_bounds
from roomsafe.sources import Tables


def search_room(tables: Tables, capacity: int, date: dt.date, start: str, end: str, wrap_midnight: bool = True) -> DataFrame:
    """Rooms with at least ``capacity`` seats on ``date`` and no booking in the range.

    An end of 23:01 or later wraps past midnight, so every large enough room is free; without ``wrap_midnight``, the
    search runs to midnight.
    The hour bounds are literal expressions, so Catalyst folds them and the
    booking filter reaches the Parquet scan as plain comparisons.
    """
    day = F.lit(date).cast("date")
    lo = first_hour(clock_seconds(F.lit(start)))
    hi = end_hour(clock_seconds(F.lit(end)), wrap_midnight)
    caps = _capacity_as_of(tables.capacity_updates, date).filter(F.col("capacity") >= F.lit(capacity))
    occupied = tables.room_bookings.filter((F.col("date") == day) & (F.col("hour") >= lo) & (F.col("hour") < hi)).select(
        "floor", "room"
    )
    return (
        tables.meeting_rooms.select("floor", "room", "did")
        .join(caps.select("floor", "room", "capacity"), ["floor", "room"])
        .join(occupied, ["floor", "room"], "left_anti")
        .select("floor", "room", "did", "capacity")
        .orderBy("capacity", "floor", "room")
    )


def capacity_as_of(tables: Tables, date: dt.date) -> DataFrame:
    """Each room's capacity in force on ``date`` with the date of the row that counts."""
    return _capacity_as_of(tables.capacity_updates, date)


def capacity_history(tables: Tables) -> DataFrame:
    """Each room's capacity as validity ranges ``[valid_from, valid_to)``."""
    return _capacity_history(tables.capacity_updates)


def capacity_upsert(tables: Tables) -> DataFrame:
    """The capacity log as the upsert stores it: one row per room and date.

    ``new_cap`` is the lowest non-NULL value of the key; ``manager_eid`` the
    lowest manager among the rows carrying it (among all rows when every value
    is NULL).
    """
    log = tables.capacity_updates.dropDuplicates()
    return (
        log.groupBy("floor", "room", "date")
        .agg(
            F.min("new_cap").alias("new_cap"),
            F.min(F.struct(F.col("new_cap").isNull().alias("nul"), "new_cap", "manager_eid")).alias("w"),
        )
        .select("floor", "room", "date", "new_cap", F.col("w.manager_eid").alias("manager_eid"))
    )


def _daily_capacity(tables: Tables, dates: DataFrame) -> DataFrame:
    """(floor, room, date, capacity) on each of ``dates`` for every room with a capacity then: at most a row per room and day."""
    ends = dates.agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    first, last = F.greatest("valid_from", "first_day"), F.least(F.date_sub("valid_to", 1), F.col("last_day"))
    held = _capacity_history(tables.capacity_updates).filter("capacity IS NOT NULL").join(F.broadcast(ends), F.lit(True))  # one row
    days = F.explode(F.when(first <= last, F.sequence(first, last))).alias("date")
    return held.select("floor", "room", days, "capacity").join(dates, "date", "left_semi")


def free_rooms_per_request(tables: Tables) -> DataFrame:
    """How many rooms would suit each booking request, and the one that fits best.

    A request looks for the capacity of the room it names.  The hours booked
    in a room on a day are one bit mask, tested against the mask of the
    requested hours.  Requests for the same hours of a day share one search,
    and rooms with the same mask and capacity count as one, so neither
    requests nor hours multiply the rooms.  Requests that cover no hour are
    left out; each is judged on the given bookings.
    """
    bounds = with_hour_bounds(tables.room_requests.filter("action = 'book'")).filter("lo_hour < hi_hour")
    asked = bounds.select("request_id", "floor", "room", "date", F.expr("shiftleft(1, int(hi_hour)) - shiftleft(1, int(lo_hour))").alias("hours"))
    dates = asked.select("date").distinct()
    booked = tables.room_bookings.join(dates, "date", "left_semi").groupBy("floor", "room", "date").agg(F.bit_or(F.expr("shiftleft(1, hour)")).alias("booked"))
    rooms = tables.meeting_rooms.select("floor", "room", F.lit(True).alias("known")).distinct()
    days = _daily_capacity(tables, dates).join(rooms, ["floor", "room"], "left").join(booked, ["floor", "room", "date"], "left").fillna(0, ["booked"])

    alike = days.filter("known").groupBy("date", "booked", "capacity").agg(F.count("*").alias("n"), F.min(F.struct("floor", "room")).alias("first"))
    asked = asked.join(days, ["floor", "room", "date"], "left")
    searches = asked.filter("capacity IS NOT NULL").select("date", "hours", "capacity").distinct()
    free = searches.select("date", "hours").distinct().join(alike, "date").filter(F.col("booked").bitwiseAND(F.col("hours")) == 0)
    found = free.select("date", "hours", "capacity", "n", F.struct("capacity", "first").alias("best"))
    wanted = searches.select("*", F.lit(0).cast("long").alias("n"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    by_capacity = found.unionByName(wanted).groupBy("date", "hours", "capacity").agg(F.sum("n").alias("n"), F.min("best").alias("best"))
    at_least = Window.partitionBy("date", "hours").orderBy(F.desc("capacity"))
    answers = by_capacity.select("date", "hours", "capacity", F.sum("n").over(at_least).alias("free_rooms"), F.min("best").over(at_least).alias("best"))
    is_free = F.col("known").isNotNull() & (F.col("booked").bitwiseAND(F.col("hours")) == 0)
    return asked.join(answers, ["date", "hours", "capacity"], "left").select(
        "request_id", F.coalesce("free_rooms", F.lit(0)).alias("free_rooms"), F.coalesce(is_free, F.lit(False)).alias("requested_free"),
        F.col("best.first.floor").alias("floor"), F.col("best.first.room").alias("room"), F.col("best.capacity").alias("capacity"),
    )
