"""Standard runs of the room request jobs over the room request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roomsafe.operators import booking, cancellations, rehoming, replay
from roomsafe.operators.slots import meeting_calendar as whole_meetings
from roomsafe.plans.saving import run_and_save
from roomsafe.sources import load_tables


def book_room(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "book_room", booking.book_room, out)


def join_meeting(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "join_meeting", booking.join_meeting, out)


def approve_meeting(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "approve_meeting", booking.approve_meeting, out)


def unbook_room(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "unbook_room", booking.unbook_room, out)


def leave_meeting(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "leave_meeting", replay.leave_meeting, out)


def room_request_processing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Verdicts of every room request; the changed tables are saved."""
    return run_and_save(spark, folder, "room_request_processing", replay.process_room_requests, out)


def request_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    verdicts, _ = replay.process_room_requests(t)
    return booking.request_outcome_summary(verdicts, t.room_requests)


def room_request_replay_by_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts in order of receipt, and those that each kind of request would get without the others."""
    return replay.order_effects(load_tables(spark, folder))


def meeting_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The meetings left after all room requests."""
    _, tables = replay.process_room_requests(load_tables(spark, folder))
    return whole_meetings(tables.room_bookings, tables.attendance)


def rehome_overfull_slots(spark: SparkSession, folder: str) -> DataFrame:
    return rehoming.rehome_overfull_slots(load_tables(spark, folder))


def meeting_cancellations_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.meeting_cancellations_by_cause(load_tables(spark, folder), dt.date(2024, 6, 30))


# The meetings of the bookings and attendance as given.
WHOLE_MEETINGS_SQL = """
WITH b AS (SELECT floor, room, date, hour, booker_eid FROM room_bookings GROUP BY ALL),
s AS (SELECT floor, room, date, hour, bool_or(approver_eid IS NOT NULL) AS approved FROM room_bookings GROUP BY ALL),
r AS (SELECT b.*, s.approved, b.hour - row_number() OVER (PARTITION BY b.floor, b.room, b.date, b.booker_eid ORDER BY b.hour) AS run
      FROM b JOIN s USING (floor, room, date, hour))
SELECT r.floor, r.room, r.date, r.booker_eid, min(r.hour) AS start_hour, max(r.hour) + 1 AS end_hour,
       count(DISTINCT r.hour) FILTER (r.approved) AS approved_hours, count(DISTINCT a.eid) AS attendees,
       count(DISTINCT (a.eid, r.hour)) FILTER (a.eid IS NOT NULL) AS attendee_hours
FROM r LEFT JOIN attendance a ON a.floor = r.floor AND a.room = r.room AND a.date = r.date AND a.hour = r.hour
GROUP BY r.floor, r.room, r.date, r.booker_eid, r.run
"""
