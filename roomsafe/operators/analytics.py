"""Usage, demand and health analytics over the booking and declaration facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsafe.functions.capacity import capacity_on_days
from roomsafe.functions.dominance import count_earlier_greater
from roomsafe.functions.health import health_rows, is_fever, temp_in_range
from roomsafe.functions.roles import kind_of, role_flags
from roomsafe.functions.timecols import hour_range, month_start, utc_date, with_hour_bounds
from roomsafe.operators.slots import SLOT, attendee_hours, booked_slots, slot_attendees
from roomsafe.session import spread
from roomsafe.sources import Tables


def _booked_with_attendees(tables: Tables) -> DataFrame:
    """Booked slots with approval flag and distinct attendee count (0 when none)."""
    counts = slot_attendees(tables.attendance)
    return (
        booked_slots(tables.room_bookings)
        .join(counts, SLOT, "left")
        .withColumn("attendees", F.coalesce(F.col("attendees"), F.lit(0)).cast("bigint"))
    )


def room_utilization_daily(tables: Tables) -> DataFrame:
    """Per room and day: booked and approved hours, attendee-hours, capacity, seat share."""
    per_day = (
        _booked_with_attendees(tables)
        .groupBy("floor", "room", "date")
        .agg(
            F.count("*").alias("booked_hours"),
            F.count(F.when(F.col("approved"), 1)).alias("approved_hours"),
            F.sum("attendees").cast("bigint").alias("attendee_hours"),
        )
    )
    caps = capacity_on_days(per_day.select("floor", "room", "date"), tables.capacity_updates)
    share = F.col("attendee_hours") / (F.col("capacity") * F.col("booked_hours"))
    return per_day.join(caps, ["floor", "room", "date"], "left").select(
        "floor",
        "room",
        "date",
        "booked_hours",
        "approved_hours",
        "attendee_hours",
        "capacity",
        F.when(F.col("capacity") > 0, share.cast("double")).alias("seat_utilization"),
    )


def department_usage_monthly(tables: Tables) -> DataFrame:
    """Per owning department and month: slots, approvals, attendee-hours, people, rooms."""
    rooms = tables.meeting_rooms.select("floor", "room", "did")
    slots = _booked_with_attendees(tables).join(rooms, ["floor", "room"]).withColumn("month", month_start(F.col("date")))
    per_month = slots.groupBy("did", "month").agg(
        F.count("*").alias("booked_slots"),
        F.count(F.when(F.col("approved"), 1)).alias("approved_slots"),
        F.sum("attendees").cast("bigint").alias("attendee_hours"),
        F.countDistinct("floor", "room").alias("rooms_used"),
    )
    people = (
        attendee_hours(tables.attendance, tables.room_bookings)
        .join(rooms, ["floor", "room"])
        .select("did", month_start(F.col("date")).alias("month"), "eid")
        .distinct()
        .groupBy("did", "month")
        .agg(F.count("*").alias("distinct_attendees"))
    )
    return per_month.join(people, ["did", "month"], "left").select(
        "did",
        "month",
        "booked_slots",
        "approved_slots",
        "attendee_hours",
        F.coalesce(F.col("distinct_attendees"), F.lit(0)).cast("bigint").alias("distinct_attendees"),
        "rooms_used",
    )


def hourly_occupancy_profile(tables: Tables) -> DataFrame:
    """Booked slots and mean attendees per slot for each ISO weekday and hour."""
    return (
        _booked_with_attendees(tables)
        .groupBy((F.weekday("date") + 1).alias("weekday"), "hour")
        .agg(F.count("*").alias("booked_slots"), F.avg("attendees").cast("double").alias("mean_attendees"))
    )


def approval_backlog(tables: Tables, as_of: dt.date) -> DataFrame:
    """Per department: pending slots ahead and overdue, and managers able to approve."""
    day = F.lit(as_of).cast("date")
    pending = (
        booked_slots(tables.room_bookings)
        .filter(~F.col("approved"))
        .join(tables.meeting_rooms.select("floor", "room", "did"), ["floor", "room"])
        .groupBy("did")
        .agg(
            F.count(F.when(F.col("date") > day, 1)).alias("pending_future"),
            F.count(F.when(F.col("date") <= day, 1)).alias("pending_past"),
            F.min(F.when(F.col("date") > day, F.col("date"))).alias("first_pending_future_date"),
        )
    )
    available = (
        tables.employees.filter(F.col("resigned_date").isNull())
        .select("eid", "did")
        .join(tables.role_members.filter(F.col("role") == "manager").select("eid").distinct(), "eid", "left_semi")
        .groupBy("did")
        .agg(F.count("*").alias("managers_available"))
    )
    return pending.join(available, "did", "left").select(
        "did",
        "pending_future",
        "pending_past",
        "first_pending_future_date",
        F.coalesce(F.col("managers_available"), F.lit(0)).cast("bigint").alias("managers_available"),
    )


def _top(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows in ``order``, ranked 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows),
    so only n rows per task reach the final ranking.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rooms_by_attendance(tables: Tables, n: int = 20) -> DataFrame:
    """The ``n`` rooms with the most attendee-hours."""
    per_room = attendee_hours(tables.attendance, tables.room_bookings).groupBy("floor", "room").agg(
        F.count("*").alias("attendee_hours")
    )
    order = [F.col("attendee_hours").desc(), F.col("floor").asc(), F.col("room").asc()]
    return _top(per_room, n, order).select("rank", "floor", "room", "attendee_hours")


def busiest_employees(tables: Tables, year: int = 2024, n: int = 100) -> DataFrame:
    """The ``n`` people with the most attendee-hours in booked slots during ``year``."""
    lo, hi = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    att = tables.attendance.filter(F.col("date").between(lo, hi))
    books = tables.room_bookings.filter(F.col("date").between(lo, hi))
    per_person = attendee_hours(att, books).groupBy("eid").agg(F.count("*").alias("meeting_hours"))
    order = [F.col("meeting_hours").desc(), F.col("eid").asc()]
    return _top(per_person, n, order).select("rank", "eid", "meeting_hours")


def quarantine_roster(tables: Tables, as_of: dt.date) -> DataFrame:
    """People in quarantine on ``as_of`` by stored end dates, with days left."""
    day = F.lit(as_of).cast("date")
    return tables.employees.filter(day.between(F.date_sub("cc_end_date", 7), F.col("cc_end_date"))).select(
        "eid",
        "did",
        "cc_end_date",
        F.datediff("cc_end_date", day).cast("int").alias("days_left"),
        F.col("resigned_date").isNotNull().alias("resigned"),
    )


def quarantine_impact_by_department(tables: Tables) -> DataFrame:
    """Per department and week: people in quarantine and the meeting hours inside their windows.

    A stored ``cc_end_date`` closes an 8-day quarantine ``[cc_end_date - 7,
    cc_end_date]``.  Each quarantined person becomes one row per quarantine
    day (8 at most), which is joined to their bookings and attendance on
    (eid, date); the weekly counts size how many meeting hours quarantines
    take out of the schedule.  Weeks start on Monday.
    """
    days = tables.employees.filter(F.col("cc_end_date").isNotNull()).select(
        "eid", "did", F.explode(F.sequence(F.date_sub("cc_end_date", 7), F.col("cc_end_date"))).alias("date")
    ).withColumn("week", F.date_trunc("week", F.col("date")).cast("date"))
    booked = tables.room_bookings.select(F.col("booker_eid").alias("eid"), *SLOT)
    attended = tables.attendance.select("eid", *SLOT)
    people = days.groupBy("did", "week").agg(F.countDistinct("eid").alias("people_in_quarantine"))
    booked_hours = days.join(booked, ["eid", "date"]).distinct().groupBy("did", "week").agg(F.count("*").alias("booked_hours"))
    attended_hours = days.join(attended, ["eid", "date"]).distinct().groupBy("did", "week").agg(F.count("*").alias("attended_hours"))
    return (
        people.join(booked_hours, ["did", "week"], "left")
        .join(attended_hours, ["did", "week"], "left")
        .select(
            "did",
            "week",
            "people_in_quarantine",
            F.coalesce(F.col("booked_hours"), F.lit(0)).alias("booked_hours"),
            F.coalesce(F.col("attended_hours"), F.lit(0)).alias("attended_hours"),
        )
    )


def department_headcount(tables: Tables, as_of: dt.date) -> DataFrame:
    """Per department id seen anywhere: active and resigned staff, kinds, rooms, known."""
    day = F.lit(as_of).cast("date")
    people = tables.employees.select("eid", "did", "resigned_date").join(role_flags(tables.role_members), "eid", "left")
    active = F.col("resigned_date").isNull() | (F.col("resigned_date") > day)
    kind = kind_of()
    staff = people.groupBy("did").agg(
        F.count(F.when(active, 1)).alias("active"),
        F.count(F.when(~active, 1)).alias("resigned"),
        F.count(F.when(active & (kind == "JUNIOR"), 1)).alias("active_juniors"),
        F.count(F.when(active & (kind == "SENIOR"), 1)).alias("active_seniors"),
        F.count(F.when(active & (kind == "MANAGER"), 1)).alias("active_managers"),
    )
    rooms = tables.meeting_rooms.groupBy("did").agg(F.count("*").alias("rooms"))
    known = tables.departments.select("did").distinct().withColumn("known", F.lit(True))
    ids = (
        tables.departments.select("did")
        .union(tables.employees.select("did"))
        .union(tables.meeting_rooms.select("did"))
        .distinct()
    )
    zero = F.lit(0).cast("bigint")
    return (
        ids.join(staff, "did", "left")
        .join(rooms, "did", "left")
        .join(known, "did", "left")
        .select(
            "did",
            *[F.coalesce(F.col(c), zero).alias(c) for c in ("active", "resigned", "active_juniors", "active_seniors", "active_managers", "rooms")],
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        )
    )


def fever_daily_summary(tables: Tables) -> DataFrame:
    """Per declared date: received and invalid declarations, people and fevers."""
    emp = tables.employees.select("eid").distinct().withColumn("known", F.lit(True))
    received = (
        tables.health_declarations.dropDuplicates(["request_id"])
        .join(emp, "eid", "left")
        .groupBy("date")
        .agg(
            F.count("*").alias("declarations"),
            F.count(F.when(~temp_in_range(F.col("temp")) | F.col("known").isNull(), 1)).alias("invalid"),
        )
    )
    current = health_rows(tables.health_declarations, tables.employees).groupBy("date").agg(
        F.count("*").alias("people"), F.count(F.when(F.col("fever"), 1)).alias("fevers")
    )
    zero = F.lit(0).cast("bigint")
    return received.join(current, "date", "left").select(
        "date",
        "declarations",
        "invalid",
        F.coalesce(F.col("people"), zero).alias("people"),
        F.coalesce(F.col("fevers"), zero).alias("fevers"),
        F.when(F.col("people") > 0, (F.col("fevers") / F.col("people")).cast("double")).alias("fever_rate"),
    )


def declaration_coverage_by_department(tables: Tables, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Monthly share of expected employee-days with a valid declaration, per department.

    Each employee row generates its own months in the period (a per-row
    generator, no join), ending at the resignation month.
    """
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    period_end = F.last_day(hi)
    stop = F.least(hi, F.coalesce(month_start(F.col("resigned_date")), hi))
    months = tables.employees.select(
        "eid",
        "did",
        "resigned_date",
        F.explode(
            F.when(F.coalesce(F.col("resigned_date"), period_end) >= lo, F.sequence(lo, stop, F.expr("INTERVAL 1 MONTH"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("month"),
    )
    last = F.least(F.last_day("month"), F.coalesce(F.col("resigned_date"), F.last_day("month")))
    expected = months.groupBy("did", "month").agg(
        F.sum(F.greatest(F.datediff(last, F.col("month")) + 1, F.lit(0))).cast("bigint").alias("expected_days")
    )
    declared = (
        health_rows(tables.health_declarations.filter(F.col("date").between(lo, period_end)), tables.employees)
        .select("eid", "date")
        .join(tables.employees.select("eid", "did", "resigned_date"), "eid")
        .filter(F.col("resigned_date").isNull() | (F.col("date") <= F.col("resigned_date")))
        .groupBy("did", month_start(F.col("date")).alias("month"))
        .agg(F.count("*").alias("declared_days"))
    )
    return (
        expected.filter(F.col("expected_days") > 0)
        .join(declared, ["did", "month"], "left")
        .select(
            "did",
            "month",
            "expected_days",
            F.coalesce(F.col("declared_days"), F.lit(0)).cast("bigint").alias("declared_days"),
        )
        .withColumn("coverage", (F.col("declared_days") / F.col("expected_days")).cast("double"))
    )


def late_declarations(tables: Tables) -> DataFrame:
    """Declarations sent on a later day than the day they declare for."""
    h = tables.health_declarations.dropDuplicates(["request_id"])
    sent = utc_date(F.col("declared_at"))
    return h.filter(sent > F.col("date")).select(
        "request_id",
        "eid",
        "date",
        "declared_at",
        F.datediff(sent, F.col("date")).cast("int").alias("days_late"),
        temp_in_range(F.col("temp")).alias("valid"),
    )


# A room request counts as late when it arrives at least this long after it was made.
LATE_REQUEST_SECONDS = 3600


def late_room_requests(tables: Tables, min_delay_seconds: int = LATE_REQUEST_SECONDS, width: int | None = None) -> DataFrame:
    """Room requests that arrived late, with their delay and how many were overtaken.

    ``delay_seconds`` is the whole seconds from ``requested_at`` to
    ``received_at``, rounded down.  ``overtaken`` counts the requests with a
    lower id (received first) that were made later than this one: the
    reordering a consumer of the request stream must absorb.  The count is
    exact over the whole table (see :mod:`roomsafe.functions.dominance`).
    """
    micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("requested_at"))
    req = tables.room_requests.select(
        "request_id",
        "action",
        F.unix_micros(F.col("requested_at")).alias("made"),
        F.floor(micros.cast("decimal(20,0)") / F.lit(1000000)).cast("bigint").alias("delay_seconds"),
    ).withColumn("late", F.col("delay_seconds") >= F.lit(min_delay_seconds))
    overtaken = count_earlier_greater(req, "request_id", "made", "late", "overtaken", width=width)
    return req.filter("late").select("request_id", "action", "delay_seconds").join(overtaken, "request_id")


def temperature_corrections(tables: Tables) -> DataFrame:
    """Person-days declared more than once, with first and final temperature.

    Few person-days are corrected, so only these are looked up among the employees.
    """
    valid = tables.health_declarations.filter(temp_in_range(F.col("temp")))
    return (
        spread(valid, "eid", "date")
        .groupBy("eid", "date")
        .agg(
            F.countDistinct("request_id").alias("versions"),
            F.min_by("temp", "request_id").alias("first_temp"),
            F.max_by("temp", "request_id").alias("final_temp"),
        )
        .filter(F.col("versions") >= 2)
        .join(tables.employees.select("eid"), "eid", "left_semi")
        .withColumn("fever_flipped", is_fever(F.col("first_temp")) != is_fever(F.col("final_temp")))
    )


def validate_room_requests(tables: Tables) -> DataFrame:
    """Room requests that cannot be decided, with the first problem found."""
    r = with_hour_bounds(tables.room_requests)
    room_known = tables.meeting_rooms.select("floor", "room").distinct().withColumn("room_ok", F.lit(True))
    emp_known = tables.employees.select("eid").distinct().withColumn("eid_ok", F.lit(True))
    problem = (
        F.when(F.col("lo_hour").isNull() | F.col("hi_hour").isNull(), F.lit("BAD_TIME"))
        .when(F.size(hour_range(F.col("lo_hour"), F.col("hi_hour"))) == 0, F.lit("EMPTY_RANGE"))
        .when(F.col("room_ok").isNull(), F.lit("UNKNOWN_ROOM"))
        .when(F.col("eid_ok").isNull(), F.lit("UNKNOWN_EMPLOYEE"))
        .when(F.col("date") < utc_date(F.col("requested_at")), F.lit("PAST_DATE"))
    )
    return (
        r.join(room_known, ["floor", "room"], "left")
        .join(emp_known, "eid", "left")
        .select("request_id", "action", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def split_room_requests(tables: Tables) -> tuple[DataFrame, Tables]:
    """Quarantine room requests that cannot be decided; pass the rest on.

    Returns the failing requests with their first problem (to be written to
    a quarantine table) and the tables whose ``room_requests`` keeps only the
    requests that passed every check.
    """
    problems = validate_room_requests(tables)
    passing = tables.room_requests.join(problems.select("request_id"), "request_id", "left_anti")
    return problems, tables.replace(room_requests=passing)
