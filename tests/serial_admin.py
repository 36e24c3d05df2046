"""Master-data requests decided one at a time on plain Python tables, to compare the set-based replay with."""

from __future__ import annotations

from collections import Counter, defaultdict

KINDS = {"JUNIOR": ["junior"], "SENIOR": ["booker", "senior"], "MANAGER": ["booker", "manager"]}


class Company:
    """The state tables; ``decide`` applies one request and returns (status, reason, evicted_slots)."""

    def __init__(self, tables):
        rows = {name: getattr(tables, name).collect() for name in (
            "departments", "employees", "role_members", "meeting_rooms", "capacity_updates", "room_bookings", "attendance")}
        self.departments = {r.did: r.dname for r in rows["departments"]}
        self.staff = {r.eid: r.asDict() for r in rows["employees"]}
        self.roles = Counter((r.eid, r.role) for r in rows["role_members"])
        self.rooms = {(r.floor, r.room): (r.rname, r.did) for r in rows["meeting_rooms"]}
        self.log = [tuple(r) for r in rows["capacity_updates"]]
        self.bookings = defaultdict(Counter)
        for r in rows["room_bookings"]:
            self.bookings[r.floor, r.room, r.date, r.hour][r.booker_eid, r.approver_eid] += 1
        self.seats = defaultdict(Counter)
        for r in rows["attendance"]:
            self.seats[r.floor, r.room, r.date, r.hour][r.eid] += 1

    def decide(self, r):
        result = getattr(self, r.action)(r)
        if isinstance(result, int):
            return "accepted", None, result
        return ("noop", None, 0) if result == "noop" else ("rejected", result, 0) if result else ("accepted", None, 0)

    def add_department(self, r):
        if r.did is None or len(r.dname or "") > 50:
            return "INVALID_VALUE"
        if r.did in self.departments:
            return "DUPLICATE_KEY"
        self.departments[r.did] = r.dname

    def remove_department(self, r):
        if r.did not in self.departments:
            return "noop"
        staff = [e for e in self.staff.values() if e["did"] == r.did]
        if any(e["resigned_date"] is None for e in staff):
            return "HAS_EMPLOYEES"
        if any(did == r.did for _, did in self.rooms.values()):
            return "HAS_ROOMS"
        if staff:
            return "HAS_FORMER_EMPLOYEES"
        del self.departments[r.did]

    def manages(self, eid, did):
        if not self.roles[eid, "manager"]:
            return "NOT_MANAGER"
        return None if did is not None and eid in self.staff and self.staff[eid]["did"] == did else "WRONG_DEPARTMENT"

    def add_room(self, r):
        if None in (r.floor, r.room, r.did) or len(r.rname or "") > 50:
            return "INVALID_VALUE"
        if (r.floor, r.room) in self.rooms:
            return "DUPLICATE_KEY"
        if r.did not in self.departments:
            return "UNKNOWN_DEPARTMENT"
        if refused := self.manages(r.eid, r.did):
            return refused
        self.rooms[r.floor, r.room] = (r.rname, r.did)
        self.log.append((r.eid, r.floor, r.room, r.requested_at.date(), r.capacity))

    def change_capacity(self, r):
        if refused := self.manages(r.eid, self.rooms.get((r.floor, r.room), (None, None))[1]):
            return refused
        full = []
        if r.capacity is not None:
            full = [s for s in self.bookings if s[:2] == (r.floor, r.room) and s[2] >= r.effective_date and len(self.seats[s]) > r.capacity]
        if any(s[2] <= r.requested_at.date() for s in full):
            return "NOT_FUTURE"
        self.log = [x for x in self.log if x[1:4] != (r.floor, r.room, r.effective_date)]
        self.log.append((r.eid, r.floor, r.room, r.effective_date, r.capacity))
        for slot in full:
            del self.bookings[slot], self.seats[slot]
        return len(full)

    def add_employee(self, r):
        if r.kind is not None and r.kind not in KINDS:
            return "noop"
        eid = max(self.staff, default=0) + 1
        email = (r.ename or "").replace(" ", "") + f"{eid}@gmail.com"
        if r.ename is None or r.did is None or max(len(r.ename), len(email)) > 50:
            return "INVALID_VALUE"
        if r.did not in self.departments:
            return "UNKNOWN_DEPARTMENT"
        if any(e["email"] == email for e in self.staff.values()):
            return "DUPLICATE_KEY"
        if r.kind is None:
            return "NO_ROLE"
        self.staff[eid] = dict(eid=eid, did=r.did, ename=r.ename, email=email, mobile_number=r.mobile_number,
                               home_number=None, office_number=None, resigned_date=None, cc_end_date=None)
        self.roles.update((eid, role) for role in KINDS[r.kind])

    def remove_employee(self, r):
        if r.eid not in self.staff:
            return "noop"
        self.staff[r.eid]["resigned_date"] = r.effective_date
        if r.effective_date is None:
            return None
        for slot in list(self.bookings):
            own = [b for b in self.bookings[slot] if b[0] == r.eid]
            if own and slot[2] > r.effective_date:
                for booking in own:
                    del self.bookings[slot][booking]
                if not self.bookings[slot]:
                    del self.bookings[slot]
                self.seats.pop(slot, None)
        for slot, people in self.seats.items():
            if slot[2] >= r.effective_date:
                people.pop(r.eid, None)

    def rows(self):
        """All tables as counted rows."""
        return {
            "departments": Counter(self.departments.items()),
            "employees": Counter(tuple(e.values()) for e in self.staff.values()),
            "role_members": +self.roles,
            "meeting_rooms": Counter((*key, *rest) for key, rest in self.rooms.items()),
            "capacity_updates": Counter(self.log),
            "room_bookings": Counter({(*slot, *b): n for slot, held in self.bookings.items() for b, n in held.items()}),
            "attendance": Counter({(eid, *slot): n for slot, held in self.seats.items() for eid, n in held.items()}),
        }
