"""Fever responses one after another on plain Python tables, to compare the set-based replay with."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict


class Meetings:
    """Bookings and seats by slot; ``respond`` applies one declaration and returns (contacts, bookings, seats removed)."""

    def __init__(self, tables):
        self.rooms = {(r.floor, r.room) for r in tables.meeting_rooms.collect()}
        self.ends = {r.eid: r.cc_end_date for r in tables.employees.collect()}
        self.bookings, self.seats = defaultdict(Counter), defaultdict(Counter)
        self.room_days, self.days = defaultdict(set), defaultdict(set)
        for r in tables.room_bookings.collect():
            self.bookings[r.floor, r.room, r.date, r.hour][r.booker_eid, r.approver_eid] += 1
        for r in tables.attendance.collect():
            self.seats[r.floor, r.room, r.date, r.hour][r.eid] += 1
        for slot in {*self.bookings, *self.seats}:
            self.room_days[slot[:3]].add(slot)
            self.days[slot[2]].add(slot)

    def contacts(self, eid, day):
        window = [day - dt.timedelta(n) for n in (1, 2, 3)]
        rooms = {s[:2] for d in window for s in self.days[d]
                 if s[:2] in self.rooms and self.seats[s][eid] and any(approver is not None for _, approver in self.bookings[s])}
        return {p for room in rooms for d in window for s in self.room_days[*room, d] for p, n in self.seats[s].items() if n} - {eid}

    def respond(self, eid, day, today):
        found = self.contacts(eid, day)
        bookings, seats = set(), 0
        known = {p for p in found if p in self.ends}
        self.ends.update(dict.fromkeys(known, day + dt.timedelta(7)))
        for slot in [s for d, slots in self.days.items() if d >= day for s in slots]:
            leaving = {eid} | (known if slot[2] <= day + dt.timedelta(7) else set())
            own = [b for b in self.bookings[slot] if b[0] in leaving and slot[2] > today]
            for booking in own:
                del self.bookings[slot][booking]
                bookings.add(slot)
            gone = set(self.seats[slot]) if own else leaving & set(self.seats[slot]) if slot[2] >= today else set()
            seats += sum(self.seats[slot].pop(p) > 0 for p in gone)
        return len(found), len(bookings), seats

    def rows(self):
        return {
            "room_bookings": Counter({(*slot, *b): n for slot, held in self.bookings.items() for b, n in held.items()}),
            "attendance": +Counter({(eid, *slot): n for slot, held in self.seats.items() for eid, n in held.items()}),
        }


def respond_serially(tables, declarations):
    """Report rows by request_id, and the meetings as they are left."""
    given, now, out = Meetings(tables), Meetings(tables), {}
    for r in sorted(declarations.collect(), key=lambda r: r.request_id):
        contacts, bookings, seats = now.respond(r.eid, r.date, r.declared_at.date())
        out[r.request_id] = (r.eid, r.date, contacts, len(given.contacts(r.eid, r.date)), bookings, seats)
    return out, now
