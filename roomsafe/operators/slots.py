"""Slots: booked room-hours, their occupancy and request hour ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsafe.functions.capacity import capacity_on_days
from roomsafe.functions.timecols import hour_range, with_hour_bounds

ROOM = ["floor", "room"]
SLOT = ["floor", "room", "date", "hour"]


def expand_slots(requests: DataFrame, wrap_midnight: bool = True) -> DataFrame:
    """One row per (request, covered hour); unreadable or empty ranges give none.

    An end of 23:01 or later wraps past midnight and leaves an empty range; without ``wrap_midnight``, it covers hour 23.
    ``explode`` of a per-row array is a narrow, map-side step: no shuffle.
    """
    return with_hour_bounds(requests, wrap_midnight=wrap_midnight).select(
        "request_id",
        "action",
        "eid",
        "floor",
        "room",
        "date",
        F.explode(hour_range(F.col("lo_hour"), F.col("hi_hour"))).alias("hour"),
    )


def booked_slots(room_bookings: DataFrame) -> DataFrame:
    """Distinct booked slots with ``approved`` = some row has an approver."""
    return room_bookings.groupBy(*SLOT).agg(F.max(F.col("approver_eid").isNotNull()).alias("approved"))


def approved_slots(room_bookings: DataFrame) -> DataFrame:
    return room_bookings.filter(F.col("approver_eid").isNotNull()).select(*SLOT).distinct()


def slot_attendees(attendance: DataFrame) -> DataFrame:
    """Distinct attendees per slot, from attendance rows (booked or not)."""
    return attendance.select("eid", *SLOT).distinct().groupBy(*SLOT).agg(F.count("*").alias("attendees"))


def attendee_hours(attendance: DataFrame, room_bookings: DataFrame) -> DataFrame:
    """Distinct attendance rows whose slot is booked."""
    return attendance.select("eid", *SLOT).distinct().join(room_bookings.select(*SLOT).distinct(), SLOT, "left_semi")


def session_occupancy(room_bookings: DataFrame, attendance: DataFrame, capacity_updates: DataFrame) -> DataFrame:
    """Every booked slot with attendees, capacity that day, approval and overflow.

    Attendance is reduced to per-slot counts before joining, and capacity is
    looked up for distinct room-days only, so the only fact-sized shuffle is
    the (eid, slot) de-duplication.
    """
    slots = booked_slots(room_bookings)
    counts = slot_attendees(attendance)
    caps = capacity_on_days(slots.select("floor", "room", "date").distinct(), capacity_updates)
    return (
        slots.join(counts, SLOT, "left")
        .join(caps, ["floor", "room", "date"], "left")
        .select(
            *SLOT,
            F.coalesce(F.col("attendees"), F.lit(0)).cast("bigint").alias("attendees"),
            "capacity",
            "approved",
        )
        .withColumn("over_capacity", F.col("capacity").isNotNull() & (F.col("attendees") > F.col("capacity")))
    )


def meeting_calendar(room_bookings: DataFrame, attendance: DataFrame) -> DataFrame:
    """Whole meetings: longest runs of hours that one person holds booked in one room on one day.

    ``approved_hours`` counts the hours whose slot is approved,
    ``attendees`` the people in at least one hour, ``attendee_hours`` their
    hours together.
    """
    held = [*ROOM, "date", "booker_eid"]
    # Hours in a row keep the same distance from their position in the day.
    run = F.col("hour") - F.row_number().over(Window.partitionBy(*held).orderBy("hour"))
    hours = room_bookings.select(*held, "hour").distinct().withColumn("run", run)
    return (
        hours.join(booked_slots(room_bookings), SLOT, "left")
        .join(attendance.select("eid", *SLOT).distinct(), SLOT, "left")
        .groupBy(*held, "run")
        .agg(
            F.min("hour").alias("start_hour"),
            (F.max("hour") + 1).alias("end_hour"),
            F.count_distinct(F.when(F.col("approved"), F.col("hour"))).alias("approved_hours"),
            F.count_distinct("eid").alias("attendees"),
            F.count("eid").alias("attendee_hours"),
        )
        .drop("run")
    )
