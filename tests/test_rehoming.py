import datetime as dt
from collections import defaultdict

import pytest

from roomsafe.operators.rehoming import _rooms_by_size, rehome_overfull_slots
from roomsafe.operators.slots import session_occupancy
from roomsafe.sources import load_tables


def choose_one_by_one(tables):
    """Let the slots choose their rooms one after another."""
    log = defaultdict(dict)
    for r in tables.capacity_updates.collect():
        log[r.floor, r.room].setdefault(r.date, []).append(r.new_cap)

    def capacity(room, date):
        days = [d for d in log[room] if d <= date]
        return min((c for c in log[room][max(days)] if c is not None), default=None) if days else None

    rooms = {(r.floor, r.room) for r in tables.meeting_rooms.collect()}
    taken = {(r.floor, r.room, r.date, r.hour) for r in tables.room_bookings.collect()}
    slots = session_occupancy(tables.room_bookings, tables.attendance, tables.capacity_updates).filter("over_capacity").collect()
    out = set()
    for s in sorted(slots, key=lambda s: (s.attendees, s.floor, s.room)):
        free = [(capacity(r, s.date), *r) for r in rooms if (*r, s.date, s.hour) not in taken]
        best = min((f for f in free if f[0] is not None and f[0] >= s.attendees), default=(None, None, None))
        taken.add((*best[1:], s.date, s.hour))
        out.add((s.floor, s.room, s.date, s.hour, s.attendees, s.capacity, best[1], best[2], best[0]))
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_slots_move_as_if_choosing_one_by_one(spark, request, which):
    tables = load_tables(spark, request.getfixturevalue(which))
    got = [tuple(r) for r in rehome_overfull_slots(tables).collect()]
    assert len(got) == len(set(got)) and set(got) == choose_one_by_one(tables)


def test_slots_compete_for_few_rooms(spark, sf0001):
    """Made-up rooms: 1-4 are over-full in the same hour; 5-8 are free, one of them without a known size."""
    day = dt.date(2024, 5, 1)
    seats = {1: 3, 2: 5, 3: 5, 4: 9}
    sizes = {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 5, 7: 7, 8: None}
    t = load_tables(spark, sf0001)
    tables = t.replace(
        meeting_rooms=spark.createDataFrame([(1, r, None, 1) for r in sizes], t.meeting_rooms.schema),
        capacity_updates=spark.createDataFrame([(1, 1, r, day, c) for r, c in sizes.items()], t.capacity_updates.schema),
        room_bookings=spark.createDataFrame([(1, r, day, 9, 1, None) for r in seats], t.room_bookings.schema),
        attendance=spark.createDataFrame([(e, 1, r, day, 9) for r, n in seats.items() for e in range(n)], t.attendance.schema),
    )
    got = {r.room: r.new_room for r in rehome_overfull_slots(tables).collect()}
    assert got == {1: 6, 2: 7, 3: None, 4: None}
    assert {tuple(r) for r in rehome_overfull_slots(tables).collect()} == choose_one_by_one(tables)


def test_rooms_are_listed_once_a_day(spark, sf0001):
    """However many hours are over-full, a day lists each room of known size once."""
    t = load_tables(spark, sf0001)
    hours = t.room_bookings.select("date", "hour").distinct()
    rooms = _rooms_by_size(t, hours.select("date").distinct())
    assert rooms.count() == rooms.select("date", "floor", "room").distinct().count() == rooms.select("date", "position").distinct().count() > 0
