import datetime as dt

import pandas as pd
import pytest
from roomsafe.plans import masterdata as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.add_department, plans.ADD_DEPARTMENT_SQL),
    (plans.remove_department, plans.REMOVE_DEPARTMENT_SQL),
    (plans.add_room, plans.ADD_ROOM_SQL),
    (plans.remove_employee, plans.REMOVE_EMPLOYEE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_masterdata_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def serial_add_employee(emp: pd.DataFrame, deps: pd.DataFrame, req: pd.DataFrame) -> dict:
    """One request at a time, the obvious way."""
    max_eid = int(emp["eid"].max()) if len(emp) else 0
    emails = set(emp["email"].dropna())
    known = set(deps["did"])
    out = {}
    for r in req.sort_values("request_id").itertuples():
        if r.kind is not None and r.kind not in ("JUNIOR", "SENIOR", "MANAGER"):
            out[r.request_id] = ("noop", None, None, None)
            continue
        eid = max_eid + 1
        email = None if r.ename is None else r.ename.replace(" ", "") + str(eid) + "@gmail.com"
        if r.ename is None or len(r.ename) > 50 or len(email) > 50 or pd.isna(r.did):
            reason = "INVALID_VALUE"
        elif r.did not in known:
            reason = "UNKNOWN_DEPARTMENT"
        elif email in emails:
            reason = "DUPLICATE_KEY"
        elif r.kind is None:
            reason = "NO_ROLE"
        else:
            reason = None
        if reason:
            out[r.request_id] = ("rejected", reason, None, None)
        else:
            max_eid = eid
            emails.add(email)
            out[r.request_id] = ("accepted", None, eid, email)
    return out


def _pdf(df):
    return df.toPandas().astype(object).where(lambda x: pd.notna(x), None)


def _folder():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def serial_change_capacity(t) -> dict:
    """Capacity requests one at a time against booked-slot occupancy."""
    import collections

    rooms = {(r.floor, r.room): r.did for r in t.meeting_rooms.collect()}
    mgr = {r.eid for r in t.role_members.filter("role = 'manager'").collect()}
    did = {r.eid: r.did for r in t.employees.collect()}
    att = collections.defaultdict(set)
    for a in t.attendance.collect():
        att[(a.floor, a.room, a.date, a.hour)].add(a.eid)
    slots = {(b.floor, b.room, b.date, b.hour) for b in t.room_bookings.collect()}
    alive = set(slots)
    out = {}
    for r in sorted(t.admin_requests.filter("action = 'change_capacity'").collect(), key=lambda x: x.request_id):
        today = r.requested_at.date()
        if r.eid not in mgr:
            out[r.request_id] = ("rejected", "NOT_MANAGER", 0)
            continue
        room_did = rooms.get((r.floor, r.room))
        if room_did is None or did.get(r.eid) != room_did:
            out[r.request_id] = ("rejected", "WRONG_DEPARTMENT", 0)
            continue
        if r.capacity is None:
            out[r.request_id] = ("accepted", None, 0)
            continue
        hit = {s for s in alive if s[0] == r.floor and s[1] == r.room and s[2] >= r.effective_date and len(att[s]) > r.capacity}
        if any(s[2] <= today for s in hit):
            out[r.request_id] = ("rejected", "NOT_FUTURE", 0)
            continue
        alive -= hit
        out[r.request_id] = ("accepted", None, len(hit))
    return out
