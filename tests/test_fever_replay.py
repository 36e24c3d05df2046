import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from roomsafe.operators import fever_replay
from roomsafe.sources import load_tables
from tests.serial_fever import respond_serially


def as_dict(report):
    return {r[0]: tuple(r)[1:] for r in report.collect()}


def assert_same_tables(after, meetings):
    for name, want in meetings.rows().items():
        assert Counter(map(tuple, getattr(after, name).collect())) == want, name
    assert {r.eid: r.cc_end_date for r in after.employees.collect()} == meetings.ends


@pytest.fixture
def chained(spark, sf0001):
    """Made-up meetings in which each response takes away the seat through which the next declaration would reach people."""
    tables = load_tables(spark, sf0001)
    day = lambda n: dt.date(2024, 5, n)
    make = lambda rows, name: spark.createDataFrame(rows, getattr(tables, name).schema)
    people = range(1, 9)
    seats = [(p, 1, 1, day(1), 9) for p in (1, 2)] + [(p, 1, p, day(2 + p), 9) for p in range(2, 8)] + [(p + 1, 1, p, day(2 + p), 9) for p in range(2, 8)] + [(99, 1, 1, day(1), 9)]
    slots = sorted({s[1:] for s in seats})
    declared = [(p, p, day(3 + p if p > 1 else 2), 38, dt.datetime(2024, 5, 2 if p == 1 else 3)) for p in range(1, 8)]
    return tables.replace(
        employees=make([(p, 1, f"P{p}", None, None, None, None, None, None) for p in people], "employees"),
        meeting_rooms=make([(1, r, None, 1) for r in range(1, 8)], "meeting_rooms"),
        room_bookings=make([(*s, 50 + n, 8) for n, s in enumerate(slots)], "room_bookings"),
        attendance=make(seats, "attendance"),
        health_declarations=spark.createDataFrame(declared, "request_id long, eid long, date date, temp int, declared_at timestamp").withColumn("temp", F.col("temp").cast("decimal(9,6)")),
    )


def test_a_removed_seat_hides_later_contacts(chained):
    want, meetings = respond_serially(chained, chained.health_declarations)
    report, effects, after = fever_replay.respond_in_order(chained)
    assert as_dict(report) == want
    assert any(contacts < given for _, _, contacts, given, _, _ in want.values())
    assert_same_tables(after, meetings)
    removed = effects.filter("request_id IS NOT NULL AND kind = 'attendance'").count()
    assert removed == sum(w[-1] for w in want.values())
