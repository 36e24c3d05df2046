"""Contact tracing from fever declarations, and the quarantines it sets.

An index case is a fever health row (person, trace date D).  Its look-back
window is the three days before D, D excluded.  Exposure sites are approved
slots the case attended in the window.  Date bands are expressed by exploding
each case to its three window dates, so every join is an equi-join on
(person, date) or on the slot; no range join over facts is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsafe.functions.health import fever_declarations, health_rows
from roomsafe.functions.timecols import utc_date
from roomsafe.operators.slots import SLOT, approved_slots
from roomsafe.session import cut_lineage
from roomsafe.sources import Tables

# Days looked back from the trace date (the trace date itself excluded).
LOOKBACK_DAYS = 3
# A contact's quarantine ends this many days after the trace date.
QUARANTINE_DAYS = 7


def window_dates(trace_date: Column, include_trace_day: bool = False) -> Column:
    """The look-back dates ``[D - 3, D)`` as an array, or ``[D - 3, D]`` with ``include_trace_day``."""
    return F.sequence(F.date_sub(trace_date, LOOKBACK_DAYS), F.date_sub(trace_date, 0 if include_trace_day else 1))


def index_cases(tables: Tables) -> DataFrame:
    """(index_eid, trace_date) of every fever health row."""
    return (
        health_rows(tables.health_declarations, tables.employees)
        .filter(F.col("fever"))
        .select(F.col("eid").alias("index_eid"), F.col("date").alias("trace_date"))
    )


def approved_known_slots(tables: Tables) -> DataFrame:
    return approved_slots(tables.room_bookings).join(
        tables.meeting_rooms.select("floor", "room").distinct(), ["floor", "room"], "left_semi"
    )


def sites_of(cases: DataFrame, tables: Tables, case_cols: list[str], include_trace_day: bool = False) -> DataFrame:
    """Approved slots each case attended in its window.

    ``cases`` carries ``eid`` and ``trace_date`` plus ``case_cols``.
    """
    days = cases.select(*case_cols, "eid", "trace_date", F.explode(window_dates(F.col("trace_date"), include_trace_day)).alias("date"))
    return (
        days.join(tables.attendance.select("eid", *SLOT), ["eid", "date"])
        .join(approved_known_slots(tables), SLOT, "left_semi")
        .select(*case_cols, "eid", "trace_date", *SLOT)
        .distinct()
    )


def exposure_sites(tables: Tables) -> DataFrame:
    cases = index_cases(tables).withColumnRenamed("index_eid", "eid")
    return sites_of(cases, tables, []).select(F.col("eid").alias("index_eid"), "trace_date", *SLOT)


def contact_tracing(tables: Tables) -> DataFrame:
    """Others in an exposed room at the same hour of day on any window date.

    Sites are first reduced to distinct (case, room, hour), then exploded back
    to the window dates, so each case meets every attendance row of a
    room-hour at most once.
    """
    sites = exposure_sites(tables)
    room_hours = sites.select("index_eid", "trace_date", "floor", "room", "hour").distinct()
    probes = room_hours.select("*", F.explode(window_dates(F.col("trace_date"))).alias("date"))
    att = tables.attendance.select(F.col("eid").alias("cc_eid"), *SLOT)
    return (
        probes.join(att, SLOT)
        .filter(F.col("cc_eid") != F.col("index_eid"))
        .select("index_eid", "trace_date", "cc_eid")
        .distinct()
    )


def contact_tracing_by_session(tables: Tables) -> DataFrame:
    """People who sat in the very same slot as a case, with the number of shared slots."""
    sites = exposure_sites(tables)
    att = tables.attendance.select(F.col("eid").alias("cc_eid"), *SLOT)
    return (
        sites.join(att, SLOT)
        .filter(F.col("cc_eid") != F.col("index_eid"))
        .distinct()
        .groupBy("index_eid", "trace_date", "cc_eid")
        .agg(F.count("*").alias("shared_slots"))
    )


def exposure_by_room(tables: Tables) -> DataFrame:
    """Per room: fever cases with a site there and distinct exposed slots."""
    sites = exposure_sites(tables)
    cases = sites.select("floor", "room", "index_eid", "trace_date").distinct().groupBy("floor", "room").agg(
        F.count("*").alias("fever_cases")
    )
    slots = sites.select(*SLOT).distinct().groupBy("floor", "room").agg(F.count("*").alias("exposed_slots"))
    return cases.join(slots, ["floor", "room"]).select("floor", "room", "fever_cases", "exposed_slots")


def _exposed_rooms(tables: Tables, include_trace_day: bool = False) -> DataFrame:
    """(request_id, eid, trace_date, today, floor, room, date): the room-days through which each fever declaration reaches people.

    ``today`` is the UTC day on which the declaration was sent.
    """
    decl = fever_declarations(tables.health_declarations, tables.employees).select(
        "request_id", "eid", F.col("date").alias("trace_date"), utc_date(F.col("declared_at")).alias("today")
    )
    return (
        sites_of(decl, tables, ["request_id", "today"], include_trace_day)
        .select("request_id", "eid", "trace_date", "today", "floor", "room")
        .distinct()
        .select("*", F.explode(window_dates(F.col("trace_date"), include_trace_day)).alias("date"))
    )


def _attended_rooms(tables: Tables) -> DataFrame:
    return tables.attendance.select(F.col("eid").alias("cc_eid"), "floor", "room", "date")


def quarantine_periods(tables: Tables) -> DataFrame:
    """Every person's quarantines from all fever declarations; periods that overlap or touch are one.

    ``declarations`` counts the declarations behind a period.  A person's
    periods are told apart by a window over the dates that reach them, of
    which there is at most one a day.
    """
    reached = (
        _exposed_rooms(tables)
        .join(_attended_rooms(tables), ["floor", "room", "date"])
        .filter(F.col("cc_eid") != F.col("eid"))
        .select(F.col("cc_eid").alias("eid"), "trace_date", "request_id")
        .distinct()
        .groupBy("eid", "trace_date")
        .agg(F.count("*").alias("declarations"))
    )
    in_order = Window.partitionBy("eid").orderBy("trace_date")
    gap = F.date_diff("trace_date", F.lag("trace_date").over(in_order)) > QUARANTINE_DAYS + 1
    return (
        reached.withColumn("starts", F.coalesce(gap, F.lit(False)).cast("int"))
        .withColumn("period", F.sum("starts").over(in_order))
        .groupBy("eid", "period")
        .agg(
            F.min("trace_date").alias("start_date"),
            F.date_add(F.max("trace_date"), QUARANTINE_DAYS).alias("end_date"),
            F.sum("declarations").alias("declarations"),
        )
        .select("eid", "start_date", "end_date", (F.date_diff("end_date", "start_date") + 1).alias("days"), "declarations")
    )


def _latest(extend_only: bool) -> list[Column]:
    """Date and id of the declaration that counts among several."""
    if extend_only:
        last = F.max(F.struct("trace_date", "request_id"))
        return [last["trace_date"].alias("trace_date"), last["request_id"].alias("request_id")]
    return [F.max_by("trace_date", "request_id").alias("trace_date"), F.max("request_id").alias("request_id")]


def quarantine_contacts(tables: Tables, extend_only: bool = False, include_trace_day: bool = False) -> DataFrame:
    """New quarantine end dates from every fever declaration, matched on room.

    A declaration reaches everyone who attended a site's room on a window
    date, at any hour.  The latest declaration (highest request id) reaching
    a person sets ``cc_end_date = D + 7``, even if that ends a quarantine
    earlier; with ``extend_only``, the one with the latest D does.  With
    ``include_trace_day``, D itself is a window date.  To avoid a declarations x
    attendees fan-out on busy room-days, each room-day keeps only its two
    latest declarations from different people: the latest one from somebody
    else than a given attendee is always among them.
    """
    latest = _latest(extend_only)
    per_person = _exposed_rooms(tables, include_trace_day).groupBy("floor", "room", "date", "eid").agg(*latest)
    w = Window.partitionBy("floor", "room", "date").orderBy(*map(F.desc, ["trace_date"] if extend_only else []), F.desc("request_id"))
    top2 = per_person.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= 2).drop("rk")
    hits = top2.join(_attended_rooms(tables), ["floor", "room", "date"]).filter(F.col("cc_eid") != F.col("eid"))
    return hits.groupBy(F.col("cc_eid").alias("eid")).agg(*latest).select("eid", F.date_add("trace_date", QUARANTINE_DAYS).alias("cc_end_date"), "request_id")


def quarantine_gaps(tables: Tables) -> DataFrame:
    """People whose stored quarantine ends before it should, or who have none.

    ``stored_end`` is the end that the latest declaration sets, ``longest_end``
    the latest end of all declarations, and ``full_end`` the same if tracing
    also looked at the day of the fever itself.
    """
    def ends_as(name: str, **options: bool) -> DataFrame:
        return quarantine_contacts(tables, **options).select("eid", F.col("cc_end_date").alias(name))

    full = ends_as("full_end", extend_only=True, include_trace_day=True)
    ends = full.join(ends_as("stored_end"), "eid", "left").join(ends_as("longest_end", extend_only=True), "eid", "left")
    return ends.filter(~F.col("full_end").eqNullSafe(F.col("stored_end"))).select("eid", "stored_end", "longest_end", "full_end")


def apply_quarantine(tables: Tables, contacts: DataFrame, extend_only: bool = False) -> Tables:
    """Employees with the new ``cc_end_date`` of every reached contact; with ``extend_only``, a later stored one stays."""
    end = (F.greatest if extend_only else F.coalesce)("new_cc", "cc_end_date")
    emp = tables.employees
    joined = emp.join(contacts.select("eid", F.col("cc_end_date").alias("new_cc")), "eid", "left")
    return tables.replace(
        employees=joined.select(
            *[end.alias(c) if c == "cc_end_date" else F.col(c) for c in emp.columns]
        )
    )


def contact_fever_rate(tables: Tables) -> DataFrame:
    """Per month and way of matching contacts: how many contacts fell ill within the quarantine.

    Levels, each a part of the next: same slot (``session``), same room and
    hour of day (``room_hour``), same room (``room``), and ``all`` other
    employees.  A contact is ill with a fever dated from the case's date to
    the end of the quarantine.  All three kinds of contact come from one
    join with attendance; ``all`` is counted from daily totals, without
    pairs.
    """
    cases = cut_lineage(index_cases(tables))
    # Everyone with a fever in [trace_date, trace_date + 7], per trace date.
    ill = (
        cases.select(F.col("index_eid").alias("cc_eid"), F.explode(F.sequence(F.date_sub("trace_date", QUARANTINE_DAYS), "trace_date")).alias("trace_date"))
        .distinct()
        .withColumn("ill", F.lit(1))
    )
    case_room = ["index_eid", "trace_date", "floor", "room"]
    sites = (
        sites_of(cases.withColumnRenamed("index_eid", "eid"), tables, [])
        .withColumnRenamed("eid", "index_eid")
        .groupBy(*case_room)
        .agg(F.collect_set(F.struct("date", "hour")).alias("slots"), F.collect_set("hour").alias("hours"))
        .select("*", F.explode(window_dates(F.col("trace_date"))).alias("date"))
    )
    att = tables.attendance.select(F.col("eid").alias("cc_eid"), *SLOT)
    closeness = (
        F.when(F.array_contains("slots", F.struct("date", "hour")), 3).when(F.array_contains("hours", F.col("hour")), 2).otherwise(1)
    )
    contacts = (
        sites.join(att, ["floor", "room", "date"])
        .filter(F.col("cc_eid") != F.col("index_eid"))
        .groupBy("index_eid", "trace_date", "cc_eid")
        .agg(F.max(closeness).alias("closeness"))
        .join(ill, ["cc_eid", "trace_date"], "left")
    )
    levels = F.slice(F.array(F.lit("room"), F.lit("room_hour"), F.lit("session")), F.lit(1), F.col("closeness"))
    month = F.trunc("trace_date", "month").alias("month")
    traced = (
        contacts.groupBy(month, "closeness")
        .agg(F.count("*").alias("contacts"), F.count("ill").alias("ill"))
        .select("month", F.explode(levels).alias("level"), "contacts", "ill")
    )
    # Every case is an employee and ill on its own date, so one is taken off both totals.
    staff = tables.employees.filter("eid IS NOT NULL").agg((F.count_distinct("eid") - 1).alias("others"))
    per_day = cases.groupBy("trace_date").agg(F.count("*").alias("cases"))
    everyone = (
        per_day.join(ill.groupBy("trace_date").agg((F.count("*") - 1).alias("ill_others")), "trace_date")
        .join(F.broadcast(staff), F.col("others") > 0)
        .select(month, F.lit("all").alias("level"), (F.col("cases") * F.col("others")).alias("contacts"), (F.col("cases") * F.col("ill_others")).alias("ill"))
    )
    return (
        traced.unionByName(everyone)
        .groupBy("month", "level")
        .agg(F.sum("contacts").alias("contacts"), F.sum("ill").alias("ill"))
        .withColumn("ill_share", F.col("ill") / F.col("contacts"))
    )
