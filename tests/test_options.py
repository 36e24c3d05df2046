"""Options by which reports and quarantines depart from the standing rules."""

import datetime as dt

import pytest

from roomsafe.operators import rooms, tracing
from roomsafe.sources import load_tables


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return load_tables(spark, sf0001)


def ends(frame):
    return {r.eid: r.cc_end_date for r in frame.select("eid", "cc_end_date").collect()}


def test_quarantines_are_only_extended(tables):
    contacts = tracing.quarantine_contacts(tables, extend_only=True)
    new, before = ends(contacts), ends(tables.employees)
    after = ends(tracing.apply_quarantine(tables, contacts, extend_only=True).employees)
    assert after == {eid: max((d for d in (old, new.get(eid)) if d), default=None) for eid, old in before.items()}
    standing = ends(tracing.quarantine_contacts(tables))
    assert standing.keys() == new.keys() and all(new[eid] >= end for eid, end in standing.items())


def test_a_search_can_run_to_midnight(tables, spark):
    day = dt.date(2024, 3, 15)
    search = lambda **options: {(r.floor, r.room) for r in rooms.search_room(busy, 1, day, "22:00", "23:30", **options).collect()}
    busy = tables.replace(room_bookings=tables.room_bookings.limit(0))
    floor, room = taken = min(search())
    busy = tables.replace(room_bookings=spark.createDataFrame([(floor, room, day, 23, 1, None)], tables.room_bookings.schema))
    assert search() - search(wrap_midnight=False) == {taken}
