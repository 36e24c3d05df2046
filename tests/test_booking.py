import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomsafe.operators import booking, replay
from roomsafe.operators.slots import meeting_calendar
from roomsafe.plans.booking import WHOLE_MEETINGS_SQL
from roomsafe.sources import load_tables
from tests.compare import assert_same, duck
from tests.serial_rooms import World, serial_approve, serial_book, serial_join, serial_replay, serial_unbook

KINDS = {"STRING": "string", "INT": "integer", "BIGINT": "long", "DATE": "date"}


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def world(spark, request):
    t = load_tables(spark, request.getfixturevalue(request.param))
    return t, World(t)


def test_join_meeting_equals_serial(world):
    t, w = world
    got = {r.request_id: (r.status, r.reason) for r in booking.join_meeting(t)[0].collect()}
    assert got == serial_join(w)


def test_book_room_equals_serial(world):
    t, w = world
    got = {r.request_id: (r.status, r.reason) for r in booking.book_room(t)[0].collect()}
    assert got == serial_book(w)


def test_approve_meeting_equals_serial(world):
    t, w = world
    got = {r.request_id: (r.status, r.reason, r.approved_slots) for r in booking.approve_meeting(t)[0].collect()}
    assert got == serial_approve(w)


def test_unbook_room_equals_serial(world):
    t, w = world
    got = {r.request_id: (r.status, r.reason, r.removed_slots) for r in booking.unbook_room(t)[0].collect()}
    assert got == serial_unbook(w)


def left(new):
    return (
        {(r.eid, r.floor, r.room, r.date, r.hour) for r in new.attendance.collect()},
        {(r.floor, r.room, r.date, r.hour, r.booker_eid, r.approver_eid) for r in new.room_bookings.collect()},
    )


def test_leave_meeting_equals_serial(world):
    t, w = world
    verdicts, new = replay.leave_meeting(t)
    rows = verdicts.collect()
    want, attendance, bookings = serial_replay(w, ("leave",))
    assert {r.request_id: (r.status, r.reason) for r in rows} == want
    assert left(new) == (attendance, bookings)
    # No seat is removed by two requests.
    assert sum(r.removed_attendance for r in rows) == len(w.attendance) - len(attendance)


def test_processing_equals_serial(world):
    t, w = world
    verdicts, new = replay.process_room_requests(t)
    want, attendance, bookings = serial_replay(w)
    rows = verdicts.collect()
    assert len(rows) == len(want)
    assert {r.request_id: (r.status, r.reason) for r in rows} == want
    assert left(new) == (attendance, bookings)


def test_processing_under_another_policy_equals_serial(world):
    t, w = world
    policy = replay.Policy(wrap_midnight=False, capacity_in_force=True, only_feverish_leave=True, cancel_all_hours=True)
    verdicts, new = replay.process_room_requests(t, policy)
    want, attendance, bookings = serial_replay(w, intended=True)
    assert {r.request_id: (r.status, r.reason) for r in verdicts.collect()} == want != serial_replay(w)[0]
    assert left(new) == (attendance, bookings)


def test_order_effects_equal_serial(world):
    t, w = world
    together = serial_replay(w)[0]
    alone = {k: v for kind in replay.RULES for k, v in serial_replay(w, (kind,))[0].items()}
    got = {r.request_id: (r.status, r.reason, r.status_alone) for r in replay.order_effects(t).collect()}
    assert got == {k: (*v, alone[k][0]) for k, v in together.items()}


def test_outcome_summary_adds_up_to_the_verdicts(world):
    t, _ = world
    verdicts, _ = replay.process_room_requests(t)
    summary = booking.request_outcome_summary(verdicts, t.room_requests)
    per_kind = {}
    for r in summary.collect():
        per_kind[(r.action, r.status)] = per_kind.get((r.action, r.status), 0) + r.requests
    want = {}
    for r in verdicts.collect():
        want[(r.action, r.status)] = want.get((r.action, r.status), 0) + 1
    assert per_kind == want
    known = t.room_requests.filter(t.room_requests.action.isin(*replay.RULES)).count()
    assert sum(per_kind.values()) == known


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_meetings_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    t = load_tables(spark, folder)
    assert_same(meeting_calendar(t.room_bookings, t.attendance), duck(folder), WHOLE_MEETINGS_SQL)


def test_replay_returns_only_what_requests_changed(spark, sf0001):
    """Made-up seats: of three given ones, one is left; the caller of the join sits in another room at 10 until then."""
    day, asked = dt.date(2024, 5, 2), dt.datetime(2024, 5, 1, 8)
    t = load_tables(spark, sf0001)
    people = [r.eid for r in t.employees.filter("resigned_date IS NULL AND cc_end_date IS NULL").orderBy("eid").limit(3).collect()]
    tables = t.replace(
        capacity_updates=t.capacity_updates.limit(0),
        health_declarations=t.health_declarations.limit(0),
        room_bookings=spark.createDataFrame([(1, r, day, 10, people[0], None) for r in (1, 2)], t.room_bookings.schema),
        attendance=spark.createDataFrame([(e, 1, 1, day, 10) for e in people], t.attendance.schema),
        room_requests=spark.createDataFrame(
            [
                (n, action, people[1], 1, room, day, "10:00", "11:00", asked, asked)
                for n, (action, room) in enumerate([("join", 2), ("leave", 1), ("join", 2)])
            ],
            t.room_requests.schema,
        ),
    )
    requests = replay._request_events(tables, replay._requests(tables)).withColumn("world", F.lit("all"))
    ruled, changes = replay._settle(tables, requests)
    assert {(r.request_id, r.rule) for r in ruled.collect()} == {(0, 7), (1, None), (2, None)}
    assert {(r.room, r.eid, r.request_id, r.until) for r in changes.collect()} == {(1, people[1], None, 1), (2, people[1], 2, None)}


def test_hours_held_elsewhere_are_events_of_the_room_day():
    """Made-up events: both callers ask to join a booked hour, and the first one sits in another room then."""
    day, blank = dt.date(2024, 5, 2), (False, 0, 10, False, False)
    events = [
        ("all", day, 1, 1, 0, 0, "booking", 7, 10, 11, *blank),
        ("all", day, 1, 1, 0, 1, "elsewhere", 0, 0, 1 << 10, *blank),
        ("all", day, 1, 1, 1, 1, "join", 8, 10, 11, *blank),
        ("all", day, 1, 1, 1, 2, "join", 9, 10, 11, *blank),
    ]
    schema = pa.schema([(c.split()[0], replay._ARROW[KINDS[c.split()[1]]]) for c in replay.OUTCOME_SCHEMA.split(", ")])
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*events)], [c.split()[0] for c in replay.EVENT_SCHEMA.split(", ")])
    rows = [r for out in replay._replay_rooms(iter([batch]), schema, False) for r in out.to_pylist()]
    assert {(r["request_id"], r["rule"]) for r in rows if r["hour"] is None} == {(1, 7), (2, None)}
    assert [(r["date"], r["eid"], r["request_id"]) for r in rows if r["hour"] is not None] == [(day, 9, 2)]
