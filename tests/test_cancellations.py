from collections import defaultdict

import pytest

from roomsafe.plans.booking import meeting_cancellations_by_cause
from roomsafe.plans.tracing import CAPACITY_EVICTIONS_SQL, FEVER_PURGE_SQL, QUARANTINE_PURGE_SQL, RESIGNATION_PURGE_SQL
from roomsafe.sources import load_tables
from tests.compare import duck
from tests.serial_rooms import World, hours_of

# The causes that are judged row by row, in SQL.
PURGED_SQL = f"""
WITH p AS (SELECT 'quarantine' AS cause, * FROM ({QUARANTINE_PURGE_SQL}) WHERE NOT blocked
           UNION ALL BY NAME SELECT 'fever' AS cause, * EXCLUDE request_id FROM ({FEVER_PURGE_SQL}) WHERE NOT blocked
           UNION ALL BY NAME SELECT 'resignation' AS cause, * FROM ({RESIGNATION_PURGE_SQL})),
s AS (SELECT DISTINCT cause, floor, room, date, hour FROM p WHERE kind = 'booking'
      UNION SELECT 'capacity', floor, room, date, hour FROM ({CAPACITY_EVICTIONS_SQL})),
a AS (SELECT cause, eid, floor, room, date, hour FROM p WHERE kind = 'attendance'
      UNION SELECT s.cause, t.eid, t.floor, t.room, t.date, t.hour FROM s JOIN attendance t USING (floor, room, date, hour))
SELECT date, cause, CAST(sum(slot) AS BIGINT), CAST(sum(seat) AS BIGINT)
FROM (SELECT date, cause, 1 AS slot, 0 AS seat FROM s UNION ALL SELECT date, cause, 0, 1 FROM a) GROUP BY ALL
"""


def cancelled_on_request(w: World) -> set[tuple]:
    """Cancellations by unbook requests in turn, and by bookers who leave, each request by itself."""
    bookers, people = defaultdict(dict), defaultdict(set)
    for b in w.bookings:
        slot = (b.floor, b.room, b.date, b.hour)
        bookers[slot][b.booker_eid] = bookers[slot].get(b.booker_eid, False) or b.approver_eid is not None
    for eid, *slot in w.attendance:
        people[tuple(slot)].add(eid)
    slots, seats, unbooked = defaultdict(set), defaultdict(set), set()
    declared = {eid for eid, _ in w.fever}
    for q in w.requests:
        covered = [(q.floor, q.room, q.date, h) for h in hours_of(q.start_time, q.end_time)]
        today = q.requested_at.date()
        if q.action == "unbook":
            own = [s for s in covered if q.eid in bookers[s] and (q.eid, s) not in unbooked]
            if own and q.date > today:
                unbooked |= {(q.eid, s) for s in own}
                slots["unbook"] |= set(own)
        elif q.action == "leave" and covered and q.eid in bookers[covered[0]] and q.date > today:
            e = w.emp.get(q.eid)
            exempt = q.eid in declared or (e and e.cc_end_date and e.cc_end_date >= q.date)
            mine = [s for s in covered if q.eid in people[s]]
            if exempt or not any(any(bookers[s].values()) for s in mine):
                slots["booker_left"].add(covered[0])
                seats["booker_left"] |= {(q.eid, s) for s in mine}
    out = defaultdict(lambda: [0, 0])
    for cause, found in slots.items():
        for s in found:
            out[s[2], cause][0] += 1
        for _, s in seats[cause] | {(eid, s) for s in found for eid in people[s]}:
            out[s[2], cause][1] += 1
    return {(*key, *counts) for key, counts in out.items()}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_cancellations_of_every_cause(spark, request, which):
    folder = request.getfixturevalue(which)
    got = [tuple(r) for r in meeting_cancellations_by_cause(spark, folder).collect()]
    expected = set(duck(folder).execute(PURGED_SQL).fetchall()) | cancelled_on_request(World(load_tables(spark, folder)))
    assert len(got) == len(set(got)) and set(got) == expected
