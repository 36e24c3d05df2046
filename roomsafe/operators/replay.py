"""Room requests of all kinds decided strictly in order of receipt.

A request's verdict depends on what earlier requests did to its slots and to
its caller's hours.  All slots of a request belong to one room and one day, so
every room-day replays its own requests in order, all room-days at once, and
assumes for each request at which hours its caller is busy in another room.
The outcome corrects these assumptions, and the room-days for which they
changed replay again, until none does.  As each verdict depends on earlier
requests only, the assumptions that hold are those of the one-by-one replay.
Few people ask for two rooms at the same hour, so few room-days can change
again; only these are kept apart and replayed until they settle, and all
others are replayed once.

A task reads a room-day's events as a stream and keeps only who books and who
attends that room on that day at the moment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomsafe.functions.capacity import capacity_on_days, latest_capacity
from roomsafe.functions.health import health_rows
from roomsafe.functions.timecols import utc_date, with_hour_bounds
from roomsafe.operators.booking import PERSON_HOUR, fever_today, person_status, quarantined
from roomsafe.operators.slots import SLOT
from roomsafe.session import cut_lineage
from roomsafe.sources import Tables

# The rules of each kind of request, in the order in which they are checked.
RULES = {
    "book": (
        "FEVER", "NOT_BOOKER", "PAST_DATE", "RESIGNED", "QUARANTINED", "SLOT_TAKEN", "PERSON_BUSY", "UNKNOWN_ROOM", "ROOM_FULL", "PERSON_BUSY",
    ),
    "join": ("FEVER", "PAST_DATE", "ALREADY_APPROVED", "RESIGNED", "ROOM_FULL", "QUARANTINED", "PERSON_BUSY", "UNKNOWN_SESSION"),
    "leave": ("PAST_DATE", "ALREADY_APPROVED", "NOT_FUTURE"),
    "approve": ("NOT_MANAGER", "WRONG_DEPARTMENT", "NOT_FUTURE", "RESIGNED", "ALREADY_APPROVED"),
    "unbook": ("NOT_FUTURE",),
}

# ``world`` keeps replays apart that must not see each other's requests.
ROOM_DAY = ["world", "date", "floor", "room"]
REQUEST = ["world", "request_id"]
# A request covers the hours from ``lo_hour`` to before ``hi_hour``; a given booking or seat covers one.  An event
# "elsewhere" says at which hours a request's caller books (bits of ``lo_hour``) and sits (``hi_hour``) in other rooms.
EVENT_SCHEMA = (
    "world STRING, date DATE, floor INT, room INT, step INT, request_id BIGINT, action STRING, eid BIGINT, lo_hour INT, hi_hour INT, "
    "approved BOOLEAN, fixed INT, capacity INT, exempt BOOLEAN, late BOOLEAN"
)
BLANKS = {"request_id": [0], "fixed": [0], "capacity": [2**31 - 1], "approved": [False], "exempt": [False], "late": [False]}
# A request with its ``rule``, or a booking or seat that requests made, changed or ended.
OUTCOME_SCHEMA = (
    "world STRING, date DATE, floor INT, room INT, hour INT, action STRING, eid BIGINT, request_id BIGINT, rule INT, until BIGINT, "
    "approver_eid BIGINT"
)


@dataclass(frozen=True)
class Policy:
    """Points on which an office may want other rules than the standing ones, which are the defaults.

    - ``wrap_midnight``: a range that ends at 23:01 or later covers nothing.  Otherwise it runs to midnight.
    - ``capacity_in_force``: rooms hold what they hold on the day of the meeting.  Otherwise the newest capacity counts,
      even if it is not yet in force.
    - ``only_feverish_leave``: of those without a quarantine, only people whose latest declaration shows a fever may leave
      an approved meeting.  Otherwise everybody may who has ever declared a temperature.
    - ``cancel_all_hours``: a booker who leaves cancels each hour they booked in the range.  Otherwise only the first one.
    """

    wrap_midnight: bool = True
    capacity_in_force: bool = False
    only_feverish_leave: bool = False
    cancel_all_hours: bool = False


STANDING = Policy()


class _RoomDay:
    """Who books and who attends each hour of one room on one day, while its events pass in order.

    ``bookings`` maps an hour's bookers to [request that made it, approved,
    approver set by a request]; ``seats`` maps its attendees to the request
    that seated them.  The request is None for rows of the given tables.
    ``elsewhere`` has the hours that a request's caller holds in other rooms.
    """

    def __init__(self, key: tuple, all_hours: bool):
        self.key, self.all_hours, self.out = key, all_hours, []
        self.bookings, self.seats, self.elsewhere = defaultdict(dict), defaultdict(dict), {}

    def given(self, action: str, eid: int, hour: int, approved: bool) -> None:
        if action == "seat":
            self.seats[hour][eid] = None
        else:
            booking = self.bookings[hour].setdefault(eid, [None, False, None])
            booking[1] = booking[1] or approved

    def end_booking(self, hour: int, eid: int, until: int) -> None:
        since, _, approver = self.bookings[hour].pop(eid)
        self.out.append((*self.key, hour, "booking", eid, since, None, until, approver))

    def end_seat(self, hour: int, eid: int, until: int) -> None:
        self.out.append((*self.key, hour, "seat", eid, self.seats[hour].pop(eid), None, until, None))

    def clear(self, hour: int, until: int) -> None:
        for eid in list(self.bookings[hour]):
            self.end_booking(hour, eid, until)
        for eid in list(self.seats[hour]):
            self.end_seat(hour, eid, until)

    def broken(self, action: str, eid: int, hour: int, first: bool, capacity: int, exempt: bool, late: bool) -> list[int]:
        """Rules that the request breaks by what the slot holds."""
        bookings, seats = self.bookings[hour], self.seats[hour]
        if action == "book":
            return [6] if bookings else []
        approved = any(b[1] for b in bookings.values())
        if action == "join":
            return [n for n, cond in ((3, approved), (5, len(seats) >= capacity), (7, eid in seats), (8, not bookings)) if cond]
        if action == "approve":
            return [5] if approved else []
        if action == "leave":
            stays = eid in seats and approved and not exempt
            return [n for n, cond in ((2, stays), (3, first and late and eid in bookings)) if cond]
        return []

    def concerns(self, action: str, eid: int, hour: int) -> bool:
        """Whether the slot holds what the request is about, so that the fixed rules count."""
        if action == "approve":
            return bool(self.bookings[hour])
        return action in ("book", "join") or eid in (self.bookings if action == "unbook" else self.seats)[hour]

    def decide(self, request: int, action: str, eid: int, lo: int, hi: int, fixed: int, capacity: int, exempt: bool, late: bool) -> None:
        """Judge a request and apply it if it breaks no rule.

        Its ``rule`` is the first one broken in the earliest failing hour; for
        leave requests, the first one broken in any hour.
        """
        found = []
        booked, seated = self.elsewhere.get(request, (0, 0))
        for hour in range(lo, hi):
            rules = self.broken(action, eid, hour, self.all_hours or hour == lo, capacity, exempt, late)
            if fixed and self.concerns(action, eid, hour):
                rules.append(fixed)
            if action == "book" and booked >> hour & 1 or action == "join" and seated >> hour & 1:
                rules.append(7)
            if action == "book" and seated >> hour & 1:
                rules.append(10)
            if rules:
                found.append(min(rules))
                if action != "leave":
                    break
        self.out.append((*self.key, None, action, eid, request, min(found, default=None), None, None))
        if not found:
            for hour in range(lo, hi):
                self.apply(request, action, eid, hour, self.all_hours or hour == lo)

    def apply(self, request: int, action: str, eid: int, hour: int, first: bool) -> None:
        bookings, seats = self.bookings[hour], self.seats[hour]
        if action == "book":
            bookings[eid] = [request, False, None]
        if action in ("book", "join"):
            seats.setdefault(eid, request)
        elif action == "approve":
            for booking in bookings.values():
                booking[1:] = [True, eid]
        elif action == "unbook" and eid in bookings:
            self.end_booking(hour, eid, request)
            if not bookings:
                self.clear(hour, request)
        elif action == "leave":
            if eid in seats:
                self.end_seat(hour, eid, request)
            if first and eid in bookings:
                self.clear(hour, request)

    def finish(self) -> list[tuple]:
        """All outcomes, with what requests made or approved and nobody ended."""
        for hour, bookings in self.bookings.items():
            self.out += [(*self.key, hour, "booking", e, b[0], None, None, b[2]) for e, b in bookings.items() if b[0] is not None or b[2] is not None]
        for hour, seats in self.seats.items():
            self.out += [(*self.key, hour, "seat", e, since, None, None, None) for e, since in seats.items() if since is not None]
        return self.out


def _values(column: pa.Array) -> list:
    """A column as a list, with dates as their day numbers."""
    if pa.types.is_date(column.type):
        column = column.cast(pa.int32())
    return column.to_pylist() if column.null_count else column.to_numpy(zero_copy_only=False).tolist()


def _replay_rooms(batches: Iterator[pa.RecordBatch], schema: pa.Schema, all_hours: bool) -> Iterator[pa.RecordBatch]:
    """Replay events with the columns of ``EVENT_SCHEMA``, sorted by room-day, step and request."""

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    now = _RoomDay((), all_hours)
    for batch in batches:
        out, columns = [], list(map(_values, batch.columns))
        keys, columns = zip(*columns[: len(ROOM_DAY)]), columns[len(ROOM_DAY) :]
        for key, step, request, action, eid, lo, hi, approved, fixed, capacity, exempt, late in zip(keys, *columns):
            if now.key != key:
                out += now.finish()
                now = _RoomDay(key, all_hours)
            if step:
                now.decide(request, action, eid, lo, hi, fixed, capacity, exempt, late)
            elif action == "elsewhere":
                now.elsewhere[request] = lo, hi
            else:
                now.given(action, eid, lo, approved)
        if out:
            yield packed(out)
    if out := now.finish():
        yield packed(out)


def _first_broken(rules: dict[int, Column]) -> Column:
    """Lowest number of a rule whose condition holds."""
    return F.coalesce(*[F.when(cond, F.lit(n)) for n, cond in sorted(rules.items())])


def _feverish(health: DataFrame, requests: DataFrame) -> DataFrame:
    """(eid, today) of the callers whose latest health row on the day of their request shows a fever.

    A window holds one person's days, each at most twice.
    """
    asked = requests.filter("action = 'leave'").select("eid", F.col("today").alias("date"), F.lit(None).cast("boolean").alias("fever")).distinct()
    so_far = Window.partitionBy("eid").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = health.select("eid", "date", "fever").unionByName(asked).withColumn("latest", F.last("fever", ignorenulls=True).over(so_far))
    return days.filter("fever IS NULL AND latest").select("eid", F.col("date").alias("today"))


def _request_events(tables: Tables, requests: DataFrame, policy: Policy = STANDING) -> DataFrame:
    """Each request that covers any hour, with what the slots' contents don't change."""
    asked = with_hour_bounds(requests, wrap_midnight=policy.wrap_midnight).filter("lo_hour < hi_hour")
    rooms = tables.meeting_rooms.groupBy("floor", "room").agg(F.min("did").alias("room_did"), F.lit(True).alias("room_known"))
    declarations = tables.health_declarations.join(requests.select("eid").distinct(), "eid", "left_semi")
    health = health_rows(declarations, tables.employees)
    declared = _feverish(health, requests) if policy.only_feverish_leave else health.select("eid").distinct()
    capacity = latest_capacity(tables.capacity_updates)
    if policy.capacity_in_force:
        capacity = capacity_on_days(asked.select("floor", "room", "date").distinct(), tables.capacity_updates)
    h = (
        asked.join(person_status(tables), "eid", "left")
        .join(fever_today(tables, requests), ["eid", "today"], "left")
        .join(declared.withColumn("declared", F.lit(True)), declared.columns, "left")
        .join(rooms, ["floor", "room"], "left")
        .join(capacity, [c for c in capacity.columns if c != "capacity"], "left")
    )
    past, late = F.col("date") < F.col("today"), F.col("date") <= F.col("today")
    fever, resigned, in_quarantine = F.col("fever"), F.col("resigned_date").isNotNull(), quarantined(F.col("today"))
    stranger, same_did = F.col("known").isNull(), F.coalesce(F.col("emp_did") == F.col("room_did"), F.lit(False))
    fixed = {
        "book": {
            1: fever, 2: F.col("is_booker").isNull() | stranger, 3: past, 4: resigned, 5: in_quarantine, 8: F.col("room_known").isNull(),
            9: F.col("capacity") <= 0,
        },
        "join": {1: fever, 2: past, 4: resigned | stranger, 6: in_quarantine},
        "leave": {1: past},
        "approve": {1: F.col("is_manager").isNull(), 2: ~same_did, 3: late, 4: resigned},
        "unbook": {1: late},
    }
    return h.select(
        "date",
        "floor",
        "room",
        F.lit(1).alias("step"),
        "request_id",
        "action",
        "eid",
        "lo_hour",
        "hi_hour",
        F.lit(None).cast("boolean").alias("approved"),
        F.coalesce(*[F.when(F.col("action") == kind, _first_broken(rules)) for kind, rules in fixed.items()]).alias("fixed"),
        F.col("capacity").cast("int").alias("capacity"),
        (F.col("declared").isNotNull() | F.coalesce(F.col("cc_end_date") >= F.col("date"), F.lit(False))).alias("exempt"),
        F.coalesce(late, F.lit(False)).alias("late"),
    )


def _filled(events: DataFrame) -> DataFrame:
    """Events with the columns of ``EVENT_SCHEMA``; what an event does not have is blank, so that tasks read columns without nulls."""

    def value(name: str, kind: str) -> Column:
        held = [F.col(name)] if name in events.columns else []
        return F.coalesce(*held, *[F.lit(x) for x in BLANKS.get(name, ())]).cast(kind).alias(name)

    return events.select(*[value(*c.split()) for c in EVENT_SCHEMA.split(", ")])


def _by_hour(requests: DataFrame) -> DataFrame:
    return requests.withColumn("hour", F.explode(F.sequence("lo_hour", F.col("hi_hour") - 1)))


def _given_rows(tables: Tables) -> DataFrame:
    """Given bookings and seats: (action, eid, slot, approved)."""
    approved = F.col("approver_eid").isNotNull()
    books = tables.room_bookings.select(F.lit("booking").alias("action"), F.col("booker_eid").alias("eid"), *SLOT, approved.alias("approved"))
    return books.unionByName(tables.attendance.select(F.lit("seat").alias("action"), "eid", *SLOT), allowMissingColumns=True)


def _held_elsewhere(asks: DataFrame, held: DataFrame) -> DataFrame:
    """Requests whose caller holds other rooms when the request arrives: ``booked`` and ``seated`` have a bit for each such hour."""
    other = held.select("world", *PERSON_HOUR, F.col("action").alias("held"), F.col("floor").alias("f"), F.col("room").alias("r"), "since", "until")
    bit = F.expr("shiftleft(1, hour)")
    return (
        asks.join(other, ["world", *PERSON_HOUR])
        .filter((F.col("f") != F.col("floor")) | (F.col("r") != F.col("room")))
        .filter(F.coalesce(F.col("since") < F.col("request_id"), F.lit(True)) & F.coalesce(F.col("until") >= F.col("request_id"), F.lit(True)))
        .groupBy(*ROOM_DAY, "request_id")
        .agg(*[F.coalesce(F.bit_or(F.when(F.col("held") == kind, bit)), F.lit(0)).alias(name) for kind, name in (("booking", "booked"), ("seat", "seated"))])
    )


def _settle(tables: Tables, requests: DataFrame, policy: Policy = STANDING) -> tuple[DataFrame, DataFrame]:
    """Repeat the replay until all assumptions hold.

    Returns the requests that cover any hour with their ``rule``, and the
    bookings and seats that requests made, approved or ended.
    """
    spark = requests.sparkSession
    schema = spark.createDataFrame([], OUTCOME_SCHEMA).schema
    arrow = pa.schema([(f.name, _ARROW[f.dataType.typeName()]) for f in schema])
    person_hour, slot = ["world", *PERSON_HOUR], ["world", *SLOT]
    given, hours = _given_rows(tables), _by_hour(requests)

    found = given.join(hours.select(*slot).distinct(), SLOT).withColumn("step", F.lit(0))
    found = found.withColumn("lo_hour", F.col("hour")).withColumn("hi_hour", F.col("hour") + 1).drop("hour")
    events = cut_lineage(_filled(requests.unionByName(found, allowMissingColumns=True)))

    # Only hours for which a caller asks for or holds several rooms can make requests depend on other rooms.
    asks = hours.filter(F.col("action").isin("book", "join")).select(*person_hour, "floor", "room", "request_id")
    held = cut_lineage(given.join(asks.select(*person_hour).distinct(), PERSON_HOUR).select(*person_hour, "floor", "room", "action"))
    where = F.struct("floor", "room")
    several = asks.drop("request_id").unionByName(held.drop("action")).groupBy(*person_hour).agg(F.min(where).alias("a"), F.max(where).alias("b"))
    several = cut_lineage(several.filter("a != b").select(*person_hour))
    asks, held = (cut_lineage(df.join(several, person_hour, "left_semi")) for df in (asks, held))
    held = held.withColumn("since", F.lit(None).cast("bigint")).withColumn("until", F.lit(None).cast("bigint"))

    def replay(events: DataFrame, busy: DataFrame) -> DataFrame:
        elsewhere = busy.withColumnsRenamed({"booked": "lo_hour", "seated": "hi_hour"})
        elsewhere = elsewhere.withColumns({"step": F.lit(0), "action": F.lit("elsewhere"), "eid": F.lit(0)})
        # By a struct, as Spark may leave out a shuffle by columns by which both parts of the union were already dealt, each in its own way.
        return cut_lineage(
            events.unionByName(_filled(elsewhere))
            .repartition(F.struct(*ROOM_DAY))
            .sortWithinPartitions(*ROOM_DAY, "step", "request_id")
            .mapInArrow(lambda batches: _replay_rooms(batches, arrow, policy.cancel_all_hours), schema)
        )

    busy = cut_lineage(_held_elsewhere(asks, held))
    outcome = replay(events, busy)
    linked = asks.unionByName(held, allowMissingColumns=True).select(*ROOM_DAY).distinct()
    settled, outcome = outcome.join(linked, ROOM_DAY, "left_anti"), cut_lineage(outcome.join(linked, ROOM_DAY, "left_semi"))
    events = None if outcome.isEmpty() else cut_lineage(events.join(linked, ROOM_DAY, "left_semi"))
    while events:
        changes = outcome.filter("hour IS NOT NULL").withColumnRenamed("request_id", "since").join(several, person_hour, "left_semi")
        changes = cut_lineage(changes.select(*held.columns))
        ended = changes.filter("since IS NULL").select(*slot, "eid", "action")
        found = cut_lineage(_held_elsewhere(asks, held.join(ended, ended.columns, "left_anti").unionByName(changes)))
        again = cut_lineage(busy.unionByName(found).groupBy(*found.columns).count().filter("count = 1").select(*ROOM_DAY).distinct())
        if again.isEmpty():
            break
        busy = found
        replayed = replay(events.join(again, ROOM_DAY, "left_semi"), busy.join(again, ROOM_DAY, "left_semi"))
        outcome = cut_lineage(outcome.join(again, ROOM_DAY, "left_anti").unionByName(replayed))
    outcome = cut_lineage(settled.unionByName(outcome))
    return outcome.filter("hour IS NULL"), outcome.filter("hour IS NOT NULL")


_ARROW = {"string": pa.string(), "integer": pa.int32(), "long": pa.int64(), "date": pa.date32(), "boolean": pa.bool_()}


def _requests(tables: Tables) -> DataFrame:
    return tables.room_requests.filter(F.col("action").isin(*RULES)).withColumn("today", utc_date(F.col("requested_at")))


def _verdicts(requests: DataFrame, ruled: DataFrame) -> DataFrame:
    """(world, request_id, action, status, reason) per request of ``requests`` (world, request_id, action)."""
    found = ruled.select(*REQUEST, "rule", F.lit(True).alias("has_hours"))
    name = F.coalesce(*[F.when(F.col("action") == kind, F.get(F.array(*map(F.lit, names)), F.col("rule") - 1)) for kind, names in RULES.items()])
    reason = F.when(F.col("has_hours").isNull(), F.lit("INVALID_VALUE")).otherwise(name)
    return requests.join(found, REQUEST, "left").select(
        *REQUEST, "action", F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"), reason.alias("reason")
    )


def _changed_tables(tables: Tables, lifetimes: DataFrame) -> Tables:
    """The given rows minus the ended ones, plus the lasting new ones, with new approvers."""
    given, lasting = F.col("request_id").isNull(), F.col("until").isNull()
    books = lifetimes.filter("action = 'booking'").select(*SLOT, F.col("eid").alias("booker_eid"), "approver_eid", "request_id", "until")
    seats = lifetimes.filter("action = 'seat'")
    booking = ["booker_eid", *SLOT]
    approvers = books.filter(given & lasting & F.col("approver_eid").isNotNull()).select(*booking, F.col("approver_eid").alias("new_approver"))
    room_bookings = (
        tables.room_bookings.join(books.filter(given & ~lasting), booking, "left_anti")
        .join(approvers, booking, "left")
        .withColumn("approver_eid", F.coalesce("new_approver", "approver_eid"))
        .select(*tables.room_bookings.columns)
        .unionByName(books.filter(~given & lasting).select(*tables.room_bookings.columns))
    )
    attendance = tables.attendance.join(seats.filter(given & ~lasting), ["eid", *SLOT], "left_anti").unionByName(
        seats.filter(~given & lasting).select(*tables.attendance.columns)
    )
    return tables.replace(room_bookings=room_bookings, attendance=attendance.select(*tables.attendance.columns))


def process_room_requests(tables: Tables, policy: Policy = STANDING) -> tuple[DataFrame, Tables]:
    """Decide all room requests by ascending request id, each on what the accepted ones before it left.

    Returns (request_id, action, status, reason) per request of a known kind,
    and the tables after all of them.
    """
    requests = _requests(tables)
    asked = cut_lineage(_request_events(tables, requests, policy).withColumn("world", F.lit("all")))
    ruled, lifetimes = _settle(tables, asked, policy)
    verdicts = _verdicts(requests.select(F.lit("all").alias("world"), "request_id", "action"), ruled)
    return cut_lineage(verdicts.drop("world")), _changed_tables(tables, lifetimes)


def leave_meeting(tables: Tables, policy: Policy = STANDING) -> tuple[DataFrame, Tables]:
    """Decide the leave requests alone, in order of receipt.

    An accepted request removes the caller's seats in its range; if the
    caller booked the range's first hour, that slot is cancelled for
    everyone.  ``removed_attendance`` counts the seats that the request
    removed, everyone's included, and ``cancelled_slots`` the slots.
    """
    leaves = tables.replace(room_requests=tables.room_requests.filter("action = 'leave'"))
    requests = _requests(leaves)
    asked = cut_lineage(_request_events(leaves, requests, policy).withColumn("world", F.lit("all")))
    ruled, lifetimes = _settle(leaves, asked, policy)
    verdicts = _verdicts(requests.select(F.lit("all").alias("world"), "request_id", "action"), ruled)
    effects = lifetimes.filter("until IS NOT NULL").groupBy(F.col("until").alias("request_id")).agg(
        F.count(F.when(F.col("action") == "seat", 1)).alias("removed_attendance"),
        F.count_distinct(F.when(F.col("action") == "booking", F.struct(*SLOT))).alias("cancelled_slots"),
    )
    verdicts = verdicts.join(effects, "request_id", "left").fillna(0, ["removed_attendance", "cancelled_slots"])
    return verdicts.drop("world", "action"), _changed_tables(tables, lifetimes)


def bookers_leaving(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """What leave requests by bookers cancel, each request judged by itself on the given tables.

    Returns the cancelled slots and the seats (eid, slot) that the same
    requests remove, the booker's other hours included.
    """
    leaves = tables.replace(room_requests=tables.room_requests.filter("action = 'leave'"))
    asked = cut_lineage(_request_events(leaves, _requests(leaves)).withColumn("world", F.col("request_id").cast("string")))
    _, lifetimes = _settle(leaves, asked)
    ended = lifetimes.filter("until IS NOT NULL")
    slots = ended.filter("action = 'booking'").select("world", *SLOT).distinct()
    seats = ended.filter("action = 'seat'").join(slots.select("world").distinct(), "world", "left_semi")
    return slots.select(*SLOT).distinct(), seats.select("eid", *SLOT).distinct()


def order_effects(tables: Tables) -> DataFrame:
    """Verdicts in order of receipt beside ``status_alone``, the status if only requests of the same kind existed."""
    requests = _requests(tables)
    asked = cut_lineage(_request_events(tables, requests).withColumn("world", F.explode(F.array(F.lit("all"), "action"))))
    ruled, _ = _settle(tables, asked)
    asked = requests.select("request_id", "action", F.explode(F.array(F.lit("all"), "action")).alias("world"))
    verdicts = cut_lineage(_verdicts(asked, ruled))
    alone = verdicts.filter("world != 'all'").select("request_id", F.col("status").alias("status_alone"))
    return verdicts.filter("world = 'all'").drop("world").join(alone, "request_id")
