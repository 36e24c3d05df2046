"""Standard runs of contact tracing, quarantine and purge jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roomsafe.functions.health import HEALTH_ROWS_SQL
from roomsafe.operators import purges, tracing
from roomsafe.plans.saving import run_and_save
from roomsafe.session import cut_lineage
from roomsafe.sources import Tables, load_tables

# Approved slots in known rooms, in SQL.
APPROVED_SLOTS_SQL = """
SELECT DISTINCT b.floor, b.room, b.date, b.hour FROM room_bookings b
WHERE b.approver_eid IS NOT NULL AND EXISTS (SELECT 1 FROM meeting_rooms r WHERE r.floor = b.floor AND r.room = b.room)
"""

# Exposure sites of every fever health row, in SQL.
EXPOSURE_SITES_SQL = f"""
WITH h AS ({HEALTH_ROWS_SQL}), ap AS ({APPROVED_SLOTS_SQL})
SELECT DISTINCT h.eid AS index_eid, h.date AS trace_date, a.floor, a.room, a.date, a.hour
FROM h JOIN attendance a ON a.eid = h.eid AND a.date >= h.date - 3 AND a.date < h.date
JOIN ap ON ap.floor = a.floor AND ap.room = a.room AND ap.date = a.date AND ap.hour = a.hour
WHERE h.fever
"""

# Valid fever declarations, overwritten ones included, in SQL.
FEVER_DECLARATIONS_SQL = """
SELECT DISTINCT request_id, eid, date, declared_at FROM health_declarations
WHERE temp BETWEEN 34 AND 43 AND temp > 37.5 AND eid IN (SELECT eid FROM employees)
"""


def exposure_sites(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.exposure_sites(load_tables(spark, folder))


def contact_tracing(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.contact_tracing(load_tables(spark, folder))


CONTACT_TRACING_SQL = f"""
WITH s AS ({EXPOSURE_SITES_SQL})
SELECT DISTINCT s.index_eid, s.trace_date, a.eid AS cc_eid
FROM s JOIN attendance a ON a.floor = s.floor AND a.room = s.room AND a.hour = s.hour
     AND a.date >= s.trace_date - 3 AND a.date < s.trace_date
WHERE a.eid <> s.index_eid
"""


def contact_tracing_by_session(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.contact_tracing_by_session(load_tables(spark, folder))


CONTACT_TRACING_BY_SESSION_SQL = f"""
WITH s AS ({EXPOSURE_SITES_SQL})
SELECT s.index_eid, s.trace_date, a.eid AS cc_eid, count(DISTINCT (s.floor, s.room, s.date, s.hour)) AS shared_slots
FROM s JOIN attendance a ON a.floor = s.floor AND a.room = s.room AND a.date = s.date AND a.hour = s.hour
WHERE a.eid <> s.index_eid
GROUP BY ALL
"""


def exposure_by_room(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.exposure_by_room(load_tables(spark, folder))


EXPOSURE_BY_ROOM_SQL = f"""
WITH s AS ({EXPOSURE_SITES_SQL})
SELECT floor, room, count(DISTINCT (index_eid, trace_date)) AS fever_cases, count(DISTINCT (date, hour)) AS exposed_slots
FROM s GROUP BY floor, room
"""


def quarantine_contacts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The new end dates; employees are saved with them."""

    def quarantine(t: Tables) -> tuple[DataFrame, Tables]:
        contacts = cut_lineage(tracing.quarantine_contacts(t))
        return contacts, tracing.apply_quarantine(t, contacts)

    return run_and_save(spark, folder, "quarantine_contacts", quarantine, out)


QUARANTINE_CONTACTS_SQL = f"""
WITH d AS ({FEVER_DECLARATIONS_SQL}), ap AS ({APPROVED_SLOTS_SQL}),
s AS (SELECT DISTINCT d.request_id, d.eid, d.date AS t, a.floor, a.room
      FROM d JOIN attendance a ON a.eid = d.eid AND a.date >= d.date - 3 AND a.date < d.date
      JOIN ap ON ap.floor = a.floor AND ap.room = a.room AND ap.date = a.date AND ap.hour = a.hour),
h AS (SELECT DISTINCT s.request_id, s.t, a.eid AS cc
      FROM s JOIN attendance a ON a.floor = s.floor AND a.room = s.room AND a.date >= s.t - 3 AND a.date < s.t
      WHERE a.eid <> s.eid)
SELECT cc AS eid, arg_max(t + 7, request_id) AS cc_end_date, max(request_id) AS request_id FROM h GROUP BY cc
"""


def quarantine_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.quarantine_gaps(load_tables(spark, folder))


def _latest_end_sql(name: str, before: str) -> str:
    """Latest quarantine end per contact; ``before`` compares a date of the window with the fever's date."""
    return f"""
SELECT c.eid, max(d.date + 7) AS {name} FROM d
JOIN attendance a ON a.eid = d.eid AND a.date >= d.date - 3 AND a.date {before} d.date
JOIN ap ON ap.floor = a.floor AND ap.room = a.room AND ap.date = a.date AND ap.hour = a.hour
JOIN attendance c ON c.floor = a.floor AND c.room = a.room AND c.date >= d.date - 3 AND c.date {before} d.date AND c.eid <> d.eid
GROUP BY c.eid"""


QUARANTINE_GAPS_SQL = f"""
WITH stored AS ({QUARANTINE_CONTACTS_SQL}), d AS ({FEVER_DECLARATIONS_SQL}), ap AS ({APPROVED_SLOTS_SQL}),
longest AS ({_latest_end_sql("longest_end", "<")}), whole AS ({_latest_end_sql("full_end", "<=")})
SELECT eid, CAST(stored.cc_end_date AS DATE) AS stored_end, CAST(longest_end AS DATE) AS longest_end, CAST(full_end AS DATE) AS full_end
FROM whole LEFT JOIN stored USING (eid) LEFT JOIN longest USING (eid) WHERE full_end IS DISTINCT FROM stored.cc_end_date
"""


def quarantine_periods(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.quarantine_periods(load_tables(spark, folder))


# Everyone each fever declaration reaches: its date d, and the UTC day it was sent.
REACHED_PEOPLE_SQL = f"""
WITH d AS (SELECT request_id, eid, date AS d, CAST(timezone('UTC', declared_at) AS DATE) AS today FROM ({FEVER_DECLARATIONS_SQL})),
s AS (SELECT DISTINCT d.*, a.floor, a.room FROM d
      JOIN attendance a ON a.eid = d.eid AND a.date >= d.d - 3 AND a.date < d.d
      JOIN room_bookings b ON b.floor = a.floor AND b.room = a.room AND b.date = a.date AND b.hour = a.hour AND b.approver_eid IS NOT NULL
      JOIN meeting_rooms m ON m.floor = a.floor AND m.room = a.room)
SELECT DISTINCT a.eid, s.d, s.request_id, s.today FROM s
JOIN attendance a ON a.floor = s.floor AND a.room = s.room AND a.date >= s.d - 3 AND a.date < s.d AND a.eid <> s.eid
"""

QUARANTINE_PERIODS_SQL = f"""
WITH c AS (SELECT eid, d, count(DISTINCT request_id) AS n FROM ({REACHED_PEOPLE_SQL}) GROUP BY eid, d),
f AS (SELECT *, lag(d) OVER (PARTITION BY eid ORDER BY d) AS earlier FROM c),
p AS (SELECT *, count(CASE WHEN earlier IS NULL OR d > earlier + 8 THEN 1 END) OVER (PARTITION BY eid ORDER BY d) AS period FROM f)
SELECT eid, min(d) AS start_date, max(d) + 7 AS end_date, CAST(max(d) - min(d) + 8 AS INTEGER) AS days, CAST(sum(n) AS BIGINT) AS declarations
FROM p GROUP BY eid, period
"""


def _purge(spark: SparkSession, folder: str, label: str, find: Callable[[Tables], DataFrame], out: str | None) -> DataFrame:
    """List what ``find`` reaches, and save bookings and attendance without the rows that nothing protects."""

    def remove(t: Tables) -> tuple[DataFrame, Tables]:
        found = cut_lineage(find(t))
        gone = found.filter("NOT blocked") if "blocked" in found.columns else found
        return found, purges.apply_removals(t, bookings=gone.filter("kind = 'booking'"), attendance=gone.filter("kind = 'attendance'"))

    return run_and_save(spark, folder, label, remove, out)


def quarantine_purge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _purge(spark, folder, "quarantine_purge", lambda t: purges.quarantine_purge(t, dt.date(2024, 6, 30)), out)


QUARANTINE_PURGE_SQL = """
SELECT DISTINCT 'booking' AS kind, b.booker_eid AS eid, b.floor, b.room, b.date, b.hour, b.date <= DATE '2024-06-30' AS blocked
FROM room_bookings b JOIN employees e ON e.eid = b.booker_eid
WHERE b.date BETWEEN e.cc_end_date - 7 AND e.cc_end_date
UNION ALL
SELECT DISTINCT 'attendance', a.eid, a.floor, a.room, a.date, a.hour, a.date < DATE '2024-06-30'
FROM attendance a JOIN employees e ON e.eid = a.eid
WHERE a.date BETWEEN e.cc_end_date - 7 AND e.cc_end_date
"""


def fever_purge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _purge(spark, folder, "fever_purge", purges.fever_purge, out)


FEVER_PURGE_SQL = f"""
WITH d AS (SELECT request_id, eid, date, CAST(timezone('UTC', declared_at) AS DATE) AS today FROM ({FEVER_DECLARATIONS_SQL}))
SELECT DISTINCT d.request_id, 'booking' AS kind, d.eid, b.floor, b.room, b.date, b.hour, b.date <= d.today AS blocked
FROM d JOIN room_bookings b ON b.booker_eid = d.eid AND b.date >= greatest(d.date, d.today)
UNION ALL
SELECT DISTINCT d.request_id, 'attendance', d.eid, a.floor, a.room, a.date, a.hour, false
FROM d JOIN attendance a ON a.eid = d.eid AND a.date >= greatest(d.date, d.today)
"""


def resignation_purge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _purge(spark, folder, "resignation_purge", purges.resignation_purge, out)


RESIGNATION_PURGE_SQL = """
SELECT DISTINCT 'booking' AS kind, b.booker_eid AS eid, b.floor, b.room, b.date, b.hour
FROM room_bookings b JOIN employees e ON e.eid = b.booker_eid WHERE b.date > e.resigned_date
UNION ALL
SELECT DISTINCT 'attendance', a.eid, a.floor, a.room, a.date, a.hour
FROM attendance a JOIN employees e ON e.eid = a.eid WHERE a.date >= e.resigned_date
"""


def capacity_evictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The slots to cancel; bookings and attendance are saved without them."""

    def evict(t: Tables) -> tuple[DataFrame, Tables]:
        slots = cut_lineage(purges.capacity_evictions(t))
        return slots, purges.apply_slot_evictions(t, slots)

    return run_and_save(spark, folder, "capacity_evictions", evict, out)


CAPACITY_EVICTIONS_SQL = """
WITH s AS (SELECT DISTINCT floor, room, date, hour FROM room_bookings),
n AS (SELECT floor, room, date, hour, count(DISTINCT eid) AS n FROM attendance GROUP BY ALL),
o AS (SELECT s.*, coalesce(n.n, 0) AS attendees FROM s LEFT JOIN n USING (floor, room, date, hour))
SELECT o.floor, o.room, o.date, o.hour, o.attendees, min(c.date) AS first_change_date
FROM o JOIN capacity_updates c ON c.floor = o.floor AND c.room = o.room AND c.date <= o.date AND c.new_cap < o.attendees
GROUP BY ALL
"""


def contact_fever_rate(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.contact_fever_rate(load_tables(spark, folder))


CONTACT_FEVER_RATE_SQL = f"""
WITH h AS (SELECT eid, date FROM ({HEALTH_ROWS_SQL}) WHERE fever), s AS ({EXPOSURE_SITES_SQL}),
c AS (SELECT index_eid, trace_date, cc_eid, 'session' AS level FROM ({CONTACT_TRACING_BY_SESSION_SQL})
      UNION ALL SELECT *, 'room_hour' FROM ({CONTACT_TRACING_SQL})
      UNION ALL SELECT DISTINCT s.index_eid, s.trace_date, a.eid, 'room' FROM s
      JOIN attendance a ON a.floor = s.floor AND a.room = s.room AND a.date >= s.trace_date - 3 AND a.date < s.trace_date AND a.eid <> s.index_eid
      UNION ALL SELECT DISTINCT h.eid, h.date, e.eid, 'all' FROM h JOIN employees e ON e.eid <> h.eid),
i AS (SELECT c.*, EXISTS (SELECT 1 FROM h WHERE h.eid = c.cc_eid AND h.date BETWEEN c.trace_date AND c.trace_date + 7) AS ill FROM c)
SELECT CAST(date_trunc('month', trace_date) AS DATE) AS month, level, count(*) AS contacts, count(*) FILTER (ill) AS ill,
       count(*) FILTER (ill) / count(*) AS ill_share
FROM i GROUP BY ALL
"""
