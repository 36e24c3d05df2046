"""Responses to fever declarations in order of receipt.

A declaration traces people on the seats and bookings that earlier responses
left, and its own response removes more of them.  Every removed row therefore
has a time: the first declaration that reaches it.

Tracing all declarations on the given tables first yields, for each row, the
earliest time at which it could go.  Declarations that look at no row that
could be gone before them have their final contacts already.  Only the others
are traced again, on the rows alive at their turn, until no removal changes.
Each depends on earlier declarations only, so what remains is the result of
responding one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsafe.functions.health import fever_declarations
from roomsafe.functions.timecols import utc_date
from roomsafe.operators.slots import SLOT
from roomsafe.operators.tracing import QUARANTINE_DAYS, sites_of, window_dates
from roomsafe.session import cut_lineage
from roomsafe.sources import Tables

NEVER = (1 << 63) - 1
ROOM_DAY = ["floor", "room", "date"]
CALL = ["request_id", "eid", "trace_date", "today"]


def _declarations(tables: Tables) -> DataFrame:
    found = fever_declarations(tables.health_declarations, tables.employees)
    return found.select("request_id", "eid", F.col("date").alias("trace_date"), utc_date(F.col("declared_at")).alias("today")).distinct()


def _exposed(sites: DataFrame) -> DataFrame:
    """Room-days through which declarations reach people."""
    return sites.select(*CALL, "floor", "room").distinct().select("*", F.explode(window_dates(F.col("trace_date"))).alias("date"))


def _reached(exposed: DataFrame, present: DataFrame) -> DataFrame:
    """(request_id, trace_date, today, contact) for people ``present`` (contact, room-day, until) when a declaration came in."""
    met = exposed.join(present, ROOM_DAY).filter((F.col("contact") != F.col("eid")) & (F.col("until") >= F.col("request_id")))
    return met.select("request_id", "trace_date", "today", "contact").distinct()


def _bans(reached: DataFrame, staff: DataFrame) -> DataFrame:
    """(eid, date, no_booking, no_seat): the first declarations that remove an employee's bookings and seats of a quarantine day."""
    first = reached.groupBy(F.col("contact").alias("eid"), "trace_date", "today").agg(F.min("request_id").alias("request_id"))
    days = first.join(staff, "eid", "left_semi").withColumn("date", F.explode(F.sequence("trace_date", F.date_add("trace_date", QUARANTINE_DAYS))))
    after = lambda rule: F.min(F.when(rule, F.col("request_id")))
    return days.groupBy("eid", "date").agg(after(F.col("date") > F.col("today")).alias("no_booking"), after(F.col("date") >= F.col("today")).alias("no_seat")).filter("no_seat IS NOT NULL")


def _by_own_fever(booking: bool) -> Column:
    """First of the person's own declarations, listed in ``fevers``, that removes a row of this date."""
    past = (lambda f: F.col("date") > f["today"]) if booking else (lambda f: F.col("date") >= f["today"])
    return F.array_min(F.transform(F.filter("fevers", lambda f: (F.col("date") >= f["trace_date"]) & past(f)), lambda f: f["request_id"]))


def _removable(tables: Tables, calls: DataFrame, bans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bookings and seats (eid, slot) that some response could remove, with ``own``, the first of the person's declarations to do so."""
    fevers = calls.groupBy("eid").agg(F.collect_list(F.struct("trace_date", "today", "request_id")).alias("fevers"))

    def rows(found: DataFrame, booking: bool) -> DataFrame:
        marked = found.distinct().join(fevers, "eid", "left").withColumn("own", _by_own_fever(booking))
        return marked.join(bans.select("eid", "date", F.lit(True).alias("banned")), ["eid", "date"], "left").drop("fevers")

    kept = F.col("own").isNotNull() | F.col("banned").isNotNull()
    books = cut_lineage(rows(tables.room_bookings.select(F.col("booker_eid").alias("eid"), *SLOT), True).filter(kept).drop("banned"))
    along = books.select(*SLOT, F.lit(True).alias("along")).distinct()
    seats = rows(tables.attendance.select("eid", *SLOT), False).join(along, SLOT, "left").filter(kept | F.col("along").isNotNull())
    return books, cut_lineage(seats.drop("banned", "along"))


def _removals(books: DataFrame, seats: DataFrame, bans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that go, each with its cause and the declaration whose response removes it; a booking takes along all seats at its slot."""
    def gone(rows: DataFrame, **reasons: Column) -> DataFrame:
        found = rows.withColumn("gone", F.least(*reasons.values())).filter("gone IS NOT NULL")
        cause = F.coalesce(*[F.when(when == F.col("gone"), F.lit(name)) for name, when in reasons.items()])
        return cut_lineage(found.select("eid", *SLOT, cause.alias("cause"), "gone"))

    lost = gone(books.join(bans, ["eid", "date"], "left"), fever=F.col("own"), quarantine=F.col("no_booking"))
    along = lost.groupBy(*SLOT).agg(F.min("gone").alias("along"))
    left = seats.join(bans, ["eid", "date"], "left").join(along, SLOT, "left")
    return lost, gone(left, fever=F.col("own"), quarantine=F.col("no_seat"), cancelled=F.col("along"))


def respond_in_order(tables: Tables) -> tuple[DataFrame, DataFrame, Tables]:
    """Trace, quarantine and purge for all fever declarations, each on what the responses before it left.

    A declaration of date D quarantines everyone who attended a site's room in
    the three days before D until D + 7, even if that ends a quarantine
    earlier.  Contacts lose their bookings and seats of D to D + 7, the
    declarer those from D on, except bookings up to the day on which it was
    sent and seats before that day.

    Returns (request_id, eid, date, contacts, contacts_as_given,
    bookings_removed, attendance_removed) per declaration, the rows concerned
    (cause, kind, eid, slot, request_id) and the new tables.  The cause is
    fever, quarantine, or cancelled for a seat at a removed booking;
    request_id is null for rows in a quarantine, or on the day of a fever,
    that the exceptions protect.
    """
    calls = cut_lineage(_declarations(tables))
    staff = tables.employees.select("eid")
    sites = cut_lineage(sites_of(calls, tables, ["request_id", "today"]))
    exposed = cut_lineage(_exposed(sites))
    around = cut_lineage(tables.attendance.select(F.col("eid").alias("contact"), *SLOT).join(exposed.select(*ROOM_DAY).distinct(), ROOM_DAY, "left_semi").distinct())
    as_given = cut_lineage(_reached(exposed, around.select("contact", *ROOM_DAY, F.lit(NEVER).alias("until")).distinct()))
    bans = cut_lineage(_bans(as_given, staff))
    books, seats = _removable(tables, calls, bans)
    lost_books, lost_seats = _removals(books, seats, bans)

    # Declarations that look at a row which may be gone by then; the others are final.
    first = lambda rows, key: rows.groupBy(*key).agg(F.min("gone").alias("gone"))
    doubtful = exposed.join(first(lost_seats, ROOM_DAY), ROOM_DAY).unionByName(sites.join(first(lost_books, SLOT), SLOT).select(*exposed.columns, "gone"))
    open_calls = cut_lineage(doubtful.filter("gone < request_id").select("request_id").distinct())
    final = as_given.join(open_calls, "request_id", "left_anti")
    open_sites = cut_lineage(sites.join(open_calls, "request_id", "left_semi"))
    open_days = _exposed(open_sites).select(*ROOM_DAY).distinct()
    near = cut_lineage(around.join(open_days, ROOM_DAY, "left_semi"))
    approved = cut_lineage(
        tables.room_bookings.filter("approver_eid IS NOT NULL").select(F.col("booker_eid").alias("eid"), *SLOT)
        .join(open_sites.select(*SLOT).distinct(), SLOT, "left_semi").distinct()
    )
    seen, reached = None, as_given
    until = F.coalesce("gone", F.lit(NEVER))
    while not open_calls.isEmpty():
        times = lost_seats.select("eid", *SLOT, "gone")
        valid = approved.join(lost_books.select("eid", *SLOT, "gone"), ["eid", *SLOT], "left").groupBy(*SLOT).agg(F.max(until).alias("approved_until"))
        alive = open_sites.join(times, ["eid", *SLOT], "left").filter(until >= F.col("request_id")).join(valid, SLOT).filter("approved_until >= request_id")
        present = near.join(times.withColumnRenamed("eid", "contact"), ["contact", *SLOT], "left").groupBy("contact", *ROOM_DAY).agg(F.max(until).alias("until"))
        reached = cut_lineage(final.unionByName(_reached(_exposed(alive), present)))
        digest = reached.agg(F.count("*"), F.bit_xor(F.xxhash64("request_id", "contact")), F.sum(F.hash("contact", "request_id").cast("long"))).first()
        if digest == seen:
            break
        seen, bans = digest, cut_lineage(_bans(reached, staff))
        lost_books, lost_seats = _removals(books, seats, bans)

    count = lambda rows, what, name: rows.groupBy("request_id").agg(what.alias(name))
    report = calls.select("request_id", "eid", F.col("trace_date").alias("date"))
    for part in (
        count(reached, F.count("*"), "contacts"),
        count(as_given, F.count("*"), "contacts_as_given"),
        count(lost_books.withColumnRenamed("gone", "request_id"), F.count_distinct(F.struct(*SLOT)), "bookings_removed"),
        count(lost_seats.withColumnRenamed("gone", "request_id"), F.count("*"), "attendance_removed"),
    ):
        report = report.join(part, "request_id", "left")
    report = cut_lineage(report.fillna(0))

    ends = reached.groupBy(F.col("contact").alias("eid")).agg(F.max_by(F.date_add("trace_date", QUARANTINE_DAYS), "request_id").alias("new_end"))
    employees = tables.employees.join(ends, "eid", "left").withColumn("cc_end_date", F.coalesce("new_end", "cc_end_date"))
    after = tables.replace(
        employees=employees.select(*tables.employees.columns),
        room_bookings=tables.room_bookings.join(lost_books.withColumnRenamed("eid", "booker_eid"), ["booker_eid", *SLOT], "left_anti").select(*tables.room_bookings.columns),
        attendance=tables.attendance.join(lost_seats, ["eid", *SLOT], "left_anti").select(*tables.attendance.columns),
    )
    return report, _effects(tables, calls, reached, lost_books, lost_seats), after


def _effects(tables: Tables, calls: DataFrame, reached: DataFrame, lost_books: DataFrame, lost_seats: DataFrame) -> DataFrame:
    """Removed rows with their cause and declaration, and rows of quarantine or fever days that stay."""
    ill = calls.select("eid", F.lit("fever").alias("cause"), F.col("trace_date").alias("date"))
    days = reached.select(F.col("contact").alias("eid"), "trace_date").distinct().join(tables.employees, "eid", "left_semi").select(
        "eid", F.lit("quarantine").alias("cause"), F.explode(F.sequence("trace_date", F.date_add("trace_date", QUARANTINE_DAYS))).alias("date"))
    concerned = ill.unionByName(days).groupBy("eid", "date").agg(F.min("cause").alias("cause"))
    out = []
    for kind, given, lost in (("booking", tables.room_bookings.withColumnRenamed("booker_eid", "eid"), lost_books), ("attendance", tables.attendance, lost_seats)):
        removed = lost.select("cause", F.lit(kind).alias("kind"), "eid", *SLOT, F.col("gone").alias("request_id"))
        spared = given.select("eid", *SLOT).distinct().join(concerned, ["eid", "date"]).join(lost, ["eid", *SLOT], "left_anti")
        out.append(removed.unionByName(spared.select("cause", F.lit(kind).alias("kind"), "eid", *SLOT, F.lit(None).cast("long").alias("request_id"))))
    return out[0].unionByName(out[1])
