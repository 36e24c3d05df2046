import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomsafe.operators import cascades
from roomsafe.sources import SCHEMAS, load_tables


def brute_delete(t, rooms, people):
    """The deletion rules applied row by row on collected tables."""
    rows = {name: [r.asDict() for r in getattr(t, name).collect()] for name in (
        "meeting_rooms", "employees", "role_members", "capacity_updates", "room_bookings", "attendance", "health_declarations")}
    known_rooms = {(r["floor"], r["room"]) for r in rows["meeting_rooms"]}
    logged = {(r["floor"], r["room"]) for r in rows["capacity_updates"]}
    report = {}
    gone_rooms = set()
    for key in sorted(set(rooms) & known_rooms):
        if key in logged:
            report[("room", key)] = ("blocked", "CAPACITY_LOG", 0, 0, 0)
        else:
            gone_rooms.add(key)
            slots = {(b["floor"], b["room"], b["date"], b["hour"]) for b in rows["room_bookings"] if (b["floor"], b["room"]) == key}
            att = sum(1 for a in rows["attendance"] if (a["floor"], a["room"]) == key)
            report[("room", key)] = ("deleted", None, len(slots), att, 0)
    roles = {r["eid"] for r in rows["role_members"]}
    attending = {a["eid"] for a in rows["attendance"]}
    approving = {b["approver_eid"] for b in rows["room_bookings"] if b["approver_eid"] is not None}
    managing = {c["manager_eid"] for c in rows["capacity_updates"]}
    known_people = {e["eid"] for e in rows["employees"]}
    gone_people = set()
    for eid in sorted(set(people) & known_people):
        for reason, holders in (("HAS_ROLE", roles), ("ATTENDANCE", attending), ("APPROVALS", approving), ("CAPACITY_LOG", managing)):
            if eid in holders:
                report[("employee", eid)] = ("blocked", reason, 0, 0, 0)
                break
        else:
            gone_people.add(eid)

    def slot(r):
        return (r["floor"], r["room"], r["date"], r["hour"])

    bookings = [b for b in rows["room_bookings"] if (b["floor"], b["room"]) not in gone_rooms]
    theirs = [b for b in bookings if b["booker_eid"] in gone_people]
    kept = [b for b in bookings if b["booker_eid"] not in gone_people]
    kept_slots = {slot(b) for b in kept}
    emptied = {}
    for b in theirs:
        if slot(b) not in kept_slots:
            emptied[slot(b)] = min(emptied.get(slot(b), b["booker_eid"]), b["booker_eid"])
    attendance = [a for a in rows["attendance"] if (a["floor"], a["room"]) not in gone_rooms]
    for eid in gone_people:
        sess = len({slot(b) for b in theirs if b["booker_eid"] == eid})
        att = sum(1 for a in attendance if emptied.get(slot(a)) == eid)
        decl = sum(1 for h in rows["health_declarations"] if h["eid"] == eid)
        report[("employee", eid)] = ("deleted", None, sess, att, decl)
    new_att = sorted((a["eid"], *slot(a)) for a in attendance if slot(a) not in emptied)
    new_book = sorted((*slot(b), b["booker_eid"]) for b in kept)
    return report, new_att, new_book


def spark_delete(t, rooms, people):
    spark = t.employees.sparkSession
    rdf = spark.createDataFrame(rooms or [(None, None)], "floor INT, room INT").na.drop()
    pdf = spark.createDataFrame([(p,) for p in people] or [(None,)], "eid BIGINT").na.drop()
    rep, new = cascades.cascade_delete(t, rdf, pdf)
    report = {}
    for r in rep.collect():
        if r.kind == "room":
            f, rm = r.key_text.split("|") if "|" in r.key_text else r.key_text.split(",")
            key = ("room", (int(f), int(rm)))
        else:
            key = ("employee", int(r.key_text))
        report[key] = (r.status, r.reason, r.removed_sessions, r.removed_attendance, r.removed_declarations)
    new_att = sorted((a.eid, a.floor, a.room, a.date, a.hour) for a in new.attendance.collect())
    new_book = sorted((b.floor, b.room, b.date, b.hour, b.booker_eid) for b in new.room_bookings.collect())
    return report, new_att, new_book


@pytest.fixture(scope="module")
def small(spark, sf0001):
    """Hand-made tables (invented ids) covering every deletion rule."""
    d = dt.date(2024, 5, 6)
    base = load_tables(spark, sf0001)

    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return base.replace(
        meeting_rooms=df("meeting_rooms", [(1, 1, "a", 1), (1, 2, "b", 1), (2, 1, None, 2)]),
        employees=df("employees", [(e, 1, f"p{e}", None, None, None, None, None, None) for e in range(1, 9)]),
        role_members=df("role_members", [(1, "manager"), (2, "senior"), (2, "senior")]),
        capacity_updates=df("capacity_updates", [(1, 1, 1, d, 5)]),
        room_bookings=df("room_bookings", [
            (1, 2, d, 9, 3, None), (1, 2, d, 9, 3, None),   # repeated row
            (2, 1, d, 10, 3, None), (2, 1, d, 10, 2, 1),    # slot booked twice
            (2, 1, d, 11, 4, None), (2, 1, d, 11, 5, None), # two deleted bookers share a slot
            (1, 1, d, 12, 6, 7),                             # approver 7 blocks
        ]),
        attendance=df("attendance", [
            (8, 1, 2, d, 9), (8, 1, 2, d, 9), (2, 2, 1, d, 10), (2, 2, 1, d, 11), (1, 1, 1, d, 12), (6, 1, 1, d, 12),
        ]),
        health_declarations=df("health_declarations", [
            (10, 3, d, Decimal("36.5"), dt.datetime(2024, 5, 6, 8)), (10, 3, d, Decimal("36.5"), dt.datetime(2024, 5, 6, 8)),
            (11, 4, d, Decimal("38.0"), dt.datetime(2024, 5, 6, 8)),
        ]),
    )


@pytest.mark.parametrize(
    "rooms,people",
    [
        ([(1, 2), (1, 1), (9, 9)], []),
        ([], [1, 2, 3, 4, 5, 6, 7, 8, 99]),
        ([(1, 2), (2, 1)], [3, 4, 5]),
    ],
)
def test_cascade_delete_equals_brute_force(small, rooms, people):
    assert spark_delete(small, rooms, people) == brute_delete(small, rooms, people)


def test_cascade_delete_on_odd_rows(spark, odd):
    t = load_tables(spark, odd)
    people = [r.eid for r in t.employees.filter(F.col("resigned_date").isNotNull()).select("eid").collect()]
    people += [r.booker_eid for r in t.room_bookings.join(t.role_members.withColumnRenamed("eid", "booker_eid"), "booker_eid", "left_anti").select("booker_eid").distinct().collect()]
    rooms = [(r.floor, r.room) for r in t.meeting_rooms.select("floor", "room").distinct().collect()][:5]
    assert spark_delete(t, rooms, sorted(set(people))) == brute_delete(t, rooms, sorted(set(people)))
