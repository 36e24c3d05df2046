"""One-request-at-a-time brute-force versions of the room request rules, for tests."""

from __future__ import annotations

import collections
import re

PATTERN = re.compile(r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$")


def seconds(text):
    if text is None:
        return None
    m = PATTERN.match(text.strip(" "))
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(4) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return h * 3600 + mi * 60 + s


def hours_of(start, end, wrap=True):
    s, e = seconds(start), seconds(end)
    if s is None or e is None:
        return []
    lo, hi = s // 3600, ((e + 3540) % 86400 if wrap else e + 3540) // 3600
    return list(range(lo, hi))


class World:
    """Plain Python copies of the tables."""

    def __init__(self, t):
        self.emp = {r.eid: r for r in t.employees.collect()}
        roles = collections.defaultdict(set)
        for r in t.role_members.collect():
            roles[r.eid].add(r.role)
        self.roles = roles
        self.rooms = {(r.floor, r.room): r.did for r in t.meeting_rooms.collect()}
        caps = collections.defaultdict(dict)
        for r in t.capacity_updates.collect():
            d = caps[(r.floor, r.room)]
            if r.date not in d:
                d[r.date] = r.new_cap
            elif r.new_cap is not None and (d[r.date] is None or r.new_cap < d[r.date]):
                d[r.date] = r.new_cap
        self.caps = caps
        self.latest_cap = {k: v[max(v)] for k, v in caps.items()}
        self.bookings = [r for r in t.room_bookings.collect()]
        self.attendance = {(r.eid, r.floor, r.room, r.date, r.hour) for r in t.attendance.collect()}
        best = {}
        for r in t.health_declarations.collect():
            if r.temp is None or not (34 <= r.temp <= 43) or r.eid not in self.emp:
                continue
            k = (r.eid, r.date)
            if k not in best or r.request_id > best[k][0]:
                best[k] = (r.request_id, float(r.temp) > 37.5)
        self.fever = {k: v[1] for k, v in best.items()}
        self.requests = sorted(t.room_requests.collect(), key=lambda r: r.request_id)

    def capacity(self, room, day):
        """Capacity in force on a day."""
        dated = {d: n for d, n in self.caps.get(room, {}).items() if d <= day}
        return dated[max(dated)] if dated else None

    def feverish(self, eid, day):
        """Whether the latest declaration up to a day shows a fever."""
        dated = {d: hot for (who, d), hot in self.fever.items() if who == eid and d <= day}
        return bool(dated) and dated[max(dated)]

    def quarantined(self, eid, day):
        e = self.emp.get(eid)
        if e is None or e.cc_end_date is None:
            return False
        import datetime as dt

        return e.cc_end_date - dt.timedelta(days=7) <= day <= e.cc_end_date


def _decide(hours, checks):
    for h in sorted(hours):
        for name, fails in checks:
            if fails(h):
                return name
    return None


def serial_join(w: World) -> dict:
    att = collections.defaultdict(set)
    busy = set()
    for eid, f, r, d, h in w.attendance:
        att[(f, r, d, h)].add(eid)
        busy.add((eid, d, h))
    booked = {}
    for b in w.bookings:
        k = (b.floor, b.room, b.date, b.hour)
        booked[k] = booked.get(k, False) or b.approver_eid is not None
    out = {}
    for q in w.requests:
        if q.action != "join":
            continue
        today = q.requested_at.date()
        hours = hours_of(q.start_time, q.end_time)
        if not hours:
            out[q.request_id] = ("rejected", "INVALID_VALUE")
            continue
        e = w.emp.get(q.eid)
        slot = lambda h: (q.floor, q.room, q.date, h)
        cap = w.latest_cap.get((q.floor, q.room))
        checks = [
            ("FEVER", lambda h: w.fever.get((q.eid, today), False)),
            ("PAST_DATE", lambda h: q.date < today),
            ("ALREADY_APPROVED", lambda h: booked.get(slot(h), False)),
            ("RESIGNED", lambda h: e is None or e.resigned_date is not None),
            ("ROOM_FULL", lambda h: cap is not None and len(att[slot(h)]) >= cap),
            ("QUARANTINED", lambda h: w.quarantined(q.eid, today)),
            ("PERSON_BUSY", lambda h: (q.eid, q.date, h) in busy),
            ("UNKNOWN_SESSION", lambda h: slot(h) not in booked),
        ]
        reason = _decide(hours, checks)
        if reason:
            out[q.request_id] = ("rejected", reason)
            continue
        for h in hours:
            att[slot(h)].add(q.eid)
            busy.add((q.eid, q.date, h))
        out[q.request_id] = ("accepted", None)
    return out


def serial_book(w: World) -> dict:
    booked = {(b.floor, b.room, b.date, b.hour) for b in w.bookings}
    books = collections.defaultdict(set)
    for b in w.bookings:
        books[(b.booker_eid, b.date, b.hour)].add((b.floor, b.room))
    attends = collections.defaultdict(set)
    for eid, f, r, d, h in w.attendance:
        attends[(eid, d, h)].add((f, r))
    out = {}
    for q in w.requests:
        if q.action != "book":
            continue
        today = q.requested_at.date()
        hours = hours_of(q.start_time, q.end_time)
        if not hours:
            out[q.request_id] = ("rejected", "INVALID_VALUE")
            continue
        e = w.emp.get(q.eid)
        room = (q.floor, q.room)
        cap = w.latest_cap.get(room)
        checks = [
            ("FEVER", lambda h: w.fever.get((q.eid, today), False)),
            ("NOT_BOOKER", lambda h: e is None or "booker" not in w.roles.get(q.eid, ())),
            ("PAST_DATE", lambda h: q.date < today),
            ("RESIGNED", lambda h: e.resigned_date is not None),
            ("QUARANTINED", lambda h: w.quarantined(q.eid, today)),
            ("SLOT_TAKEN", lambda h: (q.floor, q.room, q.date, h) in booked),
            ("PERSON_BUSY", lambda h: bool(books[(q.eid, q.date, h)] - {room})),
            ("UNKNOWN_ROOM", lambda h: room not in w.rooms),
            ("ROOM_FULL", lambda h: cap is not None and cap <= 0),
            ("PERSON_BUSY", lambda h: bool(attends[(q.eid, q.date, h)] - {room})),
        ]
        reason = _decide(hours, checks)
        if reason:
            out[q.request_id] = ("rejected", reason)
            continue
        for h in hours:
            booked.add((q.floor, q.room, q.date, h))
            books[(q.eid, q.date, h)].add(room)
            attends[(q.eid, q.date, h)].add(room)
        out[q.request_id] = ("accepted", None)
    return out


def serial_approve(w: World) -> dict:
    approved = {}
    for b in w.bookings:
        k = (b.floor, b.room, b.date, b.hour)
        approved[k] = approved.get(k, False) or b.approver_eid is not None
    mgr = {eid for eid, r in w.roles.items() if "manager" in r}
    out = {}
    for q in w.requests:
        if q.action != "approve":
            continue
        today = q.requested_at.date()
        hours = hours_of(q.start_time, q.end_time)
        if not hours:
            out[q.request_id] = ("rejected", "INVALID_VALUE", 0)
            continue
        booked = [h for h in hours if (q.floor, q.room, q.date, h) in approved]
        e = w.emp.get(q.eid)
        room_did = w.rooms.get((q.floor, q.room))
        checks = [
            ("NOT_MANAGER", lambda h: q.eid not in mgr),
            ("WRONG_DEPARTMENT", lambda h: room_did is None or e is None or e.did != room_did),
            ("NOT_FUTURE", lambda h: q.date <= today),
            ("RESIGNED", lambda h: e is not None and e.resigned_date is not None),
            ("ALREADY_APPROVED", lambda h: approved[(q.floor, q.room, q.date, h)]),
        ]
        reason = _decide(booked, checks)
        if reason:
            out[q.request_id] = ("rejected", reason, 0)
            continue
        for h in booked:
            approved[(q.floor, q.room, q.date, h)] = True
        out[q.request_id] = ("accepted", None, len(booked))
    return out


def serial_unbook(w: World) -> dict:
    own = {(b.booker_eid, b.floor, b.room, b.date, b.hour) for b in w.bookings}
    out = {}
    for q in w.requests:
        if q.action != "unbook":
            continue
        today = q.requested_at.date()
        hours = hours_of(q.start_time, q.end_time)
        if not hours:
            out[q.request_id] = ("rejected", "INVALID_VALUE", 0)
            continue
        matched = {(q.eid, q.floor, q.room, q.date, h) for h in hours} & own
        if any(m[3] <= today for m in matched):
            out[q.request_id] = ("rejected", "NOT_FUTURE", 0)
            continue
        own -= matched
        out[q.request_id] = ("accepted", None, len(matched))
    return out


def serial_replay(w: World, kinds=("book", "join", "leave", "approve", "unbook"), intended=False):
    """All requests of ``kinds`` one by one, each on what the earlier ones left.

    ``intended`` follows the policy in which every option differs from the standing rules.
    Returns the verdicts and the attendance and (distinct) booking rows left afterwards.
    """
    bookings = collections.defaultdict(dict)  # slot -> booker -> approvers
    seats = collections.defaultdict(set)
    books, attends = collections.defaultdict(set), collections.defaultdict(set)
    for b in w.bookings:
        slot = (b.floor, b.room, b.date, b.hour)
        bookings[slot].setdefault(b.booker_eid, set()).add(b.approver_eid)
        books[(b.booker_eid, b.date, b.hour)].add(slot)
    for eid, *slot in w.attendance:
        seats[tuple(slot)].add(eid)
        attends[(eid, *slot[2:])].add(tuple(slot))
    declared = {eid for (eid, _d) in w.fever}

    def approved(slot):
        return any(a is not None for row in bookings[slot].values() for a in row)

    def unseat(slot, eid):
        seats[slot].discard(eid)
        attends[(eid, *slot[2:])].discard(slot)

    def unbook(slot, eid):
        del bookings[slot][eid]
        books[(eid, *slot[2:])].discard(slot)
        if not bookings[slot]:
            for other in list(seats[slot]):
                unseat(slot, other)

    out = {}
    for q in w.requests:
        if q.action not in kinds:
            continue
        hours = hours_of(q.start_time, q.end_time, not intended)
        if not hours:
            out[q.request_id] = ("rejected", "INVALID_VALUE")
            continue
        today, e, roles = q.requested_at.date(), w.emp.get(q.eid), w.roles.get(q.eid, ())
        cap = w.capacity((q.floor, q.room), q.date) if intended else w.latest_cap.get((q.floor, q.room))
        slots = [(q.floor, q.room, q.date, h) for h in hours]
        me = lambda s: (q.eid, *s[2:])
        fever, quarantined = w.fever.get((q.eid, today), False), w.quarantined(q.eid, today)
        mine = [s for s in slots if q.eid in seats[s]]
        if q.action == "book":
            checks = [
                ("FEVER", lambda s: fever), ("NOT_BOOKER", lambda s: e is None or "booker" not in roles), ("PAST_DATE", lambda s: q.date < today),
                ("RESIGNED", lambda s: e.resigned_date is not None), ("QUARANTINED", lambda s: quarantined), ("SLOT_TAKEN", lambda s: bool(bookings[s])),
                ("PERSON_BUSY", lambda s: bool(books[me(s)] - {s})), ("UNKNOWN_ROOM", lambda s: s[:2] not in w.rooms),
                ("ROOM_FULL", lambda s: cap is not None and cap <= 0), ("PERSON_BUSY", lambda s: bool(attends[me(s)] - {s})),
            ]
        elif q.action == "join":
            checks = [
                ("FEVER", lambda s: fever), ("PAST_DATE", lambda s: q.date < today), ("ALREADY_APPROVED", approved),
                ("RESIGNED", lambda s: e is None or e.resigned_date is not None), ("ROOM_FULL", lambda s: cap is not None and len(seats[s]) >= cap),
                ("QUARANTINED", lambda s: quarantined), ("PERSON_BUSY", lambda s: bool(attends[me(s)])), ("UNKNOWN_SESSION", lambda s: not bookings[s]),
            ]
        elif q.action == "approve":
            slots = [s for s in slots if bookings[s]]
            did = w.rooms.get((q.floor, q.room))
            checks = [
                ("NOT_MANAGER", lambda s: "manager" not in roles), ("WRONG_DEPARTMENT", lambda s: did is None or e is None or e.did != did),
                ("NOT_FUTURE", lambda s: q.date <= today), ("RESIGNED", lambda s: e.resigned_date is not None), ("ALREADY_APPROVED", approved),
            ]
        elif q.action == "unbook":
            slots = [s for s in slots if q.eid in bookings[s]]
            checks = [("NOT_FUTURE", lambda s: q.date <= today)]
        if q.action == "leave":
            exempt = (w.feverish(q.eid, today) if intended else q.eid in declared) or (e is not None and e.cc_end_date is not None and e.cc_end_date >= q.date)
            cancelled = [s for s in (slots if intended else slots[:1]) if q.eid in bookings[s]]
            reason = (
                "PAST_DATE" if mine and q.date < today
                else "ALREADY_APPROVED" if not exempt and any(map(approved, mine))
                else "NOT_FUTURE" if cancelled and q.date <= today
                else None
            )
        else:
            reason = next((name for s in slots for name, fails in checks if fails(s)), None)
        out[q.request_id] = ("rejected" if reason else "accepted", reason)
        if reason:
            continue
        for s in slots:
            if q.action == "book":
                bookings[s][q.eid] = {None}
                books[me(s)].add(s)
            if q.action in ("book", "join"):
                seats[s].add(q.eid)
                attends[me(s)].add(s)
            elif q.action == "approve":
                bookings[s] = {booker: {q.eid} for booker in bookings[s]}
            elif q.action == "unbook":
                unbook(s, q.eid)
            elif q.action == "leave":
                unseat(s, q.eid)
        for s in cancelled if q.action == "leave" else ():
            for booker in list(bookings[s]):
                unbook(s, booker)
    attendance = {(eid, *s) for s, people in seats.items() for eid in people}
    left = {(*s, booker, approver) for s, rows in bookings.items() for booker, approvers in rows.items() for approver in approvers}
    return out, attendance, left
