"""Standard runs of the usage, demand and health analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roomsafe.functions.capacity import CAPACITY_HISTORY_SQL
from roomsafe.functions.health import HEALTH_ROWS_SQL
from roomsafe.operators import analytics
from roomsafe.plans.reports import EXPAND_SLOTS_SQL, _clock_sql
from roomsafe.session import fresh_root
from roomsafe.sources import load_tables, write_tables

# Booked slots with approval and distinct attendees, in SQL.
BOOKED_SLOTS_SQL = """
SELECT s.floor, s.room, s.date, s.hour, s.approved, coalesce(a.n, 0) AS attendees
FROM (SELECT floor, room, date, hour, bool_or(approver_eid IS NOT NULL) AS approved FROM room_bookings GROUP BY ALL) s
LEFT JOIN (SELECT floor, room, date, hour, count(DISTINCT eid) AS n FROM attendance GROUP BY ALL) a
USING (floor, room, date, hour)
"""

# Distinct attendance rows at booked slots, in SQL.
ATTENDEE_HOURS_SQL = """
SELECT DISTINCT a.eid, a.floor, a.room, a.date, a.hour FROM attendance a
WHERE EXISTS (SELECT 1 FROM room_bookings b WHERE b.floor = a.floor AND b.room = a.room
              AND b.date = a.date AND b.hour = a.hour)
"""


def room_utilization_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.room_utilization_daily(load_tables(spark, folder))


ROOM_UTILIZATION_DAILY_SQL = f"""
WITH s AS ({BOOKED_SLOTS_SQL}), hist AS ({CAPACITY_HISTORY_SQL}),
d AS (SELECT floor, room, date, count(*) AS booked_hours, count(*) FILTER (WHERE approved) AS approved_hours,
             CAST(sum(attendees) AS BIGINT) AS attendee_hours FROM s GROUP BY ALL)
SELECT d.floor, d.room, d.date, d.booked_hours, d.approved_hours, d.attendee_hours, h.capacity,
       CASE WHEN h.capacity > 0 THEN d.attendee_hours / (h.capacity * d.booked_hours) END AS seat_utilization
FROM d LEFT JOIN hist h ON h.floor = d.floor AND h.room = d.room AND d.date >= h.valid_from
     AND (h.valid_to IS NULL OR d.date < h.valid_to)
"""


def department_usage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.department_usage_monthly(load_tables(spark, folder))


DEPARTMENT_USAGE_MONTHLY_SQL = f"""
WITH s AS ({BOOKED_SLOTS_SQL}), ah AS ({ATTENDEE_HOURS_SQL}),
m AS (SELECT r.did, date_trunc('month', s.date)::DATE AS month, count(*) AS booked_slots,
             count(*) FILTER (WHERE s.approved) AS approved_slots, CAST(sum(s.attendees) AS BIGINT) AS attendee_hours,
             count(DISTINCT (s.floor, s.room)) AS rooms_used
      FROM s JOIN meeting_rooms r ON r.floor = s.floor AND r.room = s.room GROUP BY ALL),
p AS (SELECT r.did, date_trunc('month', ah.date)::DATE AS month, count(DISTINCT ah.eid) AS distinct_attendees
      FROM ah JOIN meeting_rooms r ON r.floor = ah.floor AND r.room = ah.room GROUP BY ALL)
SELECT m.did, m.month, m.booked_slots, m.approved_slots, m.attendee_hours,
       coalesce(p.distinct_attendees, 0) AS distinct_attendees, m.rooms_used
FROM m LEFT JOIN p USING (did, month)
"""


def hourly_occupancy_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_occupancy_profile(load_tables(spark, folder))


HOURLY_OCCUPANCY_PROFILE_SQL = f"""
WITH s AS ({BOOKED_SLOTS_SQL})
SELECT CAST(isodow(date) AS INT) AS weekday, hour, count(*) AS booked_slots, avg(attendees) AS mean_attendees
FROM s GROUP BY ALL
"""


def approval_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approval_backlog(load_tables(spark, folder), dt.date(2024, 6, 30))


APPROVAL_BACKLOG_SQL = f"""
WITH s AS ({BOOKED_SLOTS_SQL}),
p AS (SELECT r.did, count(*) FILTER (WHERE s.date > DATE '2024-06-30') AS pending_future,
             count(*) FILTER (WHERE s.date <= DATE '2024-06-30') AS pending_past,
             min(s.date) FILTER (WHERE s.date > DATE '2024-06-30') AS first_pending_future_date
      FROM s JOIN meeting_rooms r ON r.floor = s.floor AND r.room = s.room WHERE NOT s.approved GROUP BY r.did),
m AS (SELECT did, count(*) AS n FROM employees WHERE resigned_date IS NULL
      AND eid IN (SELECT eid FROM role_members WHERE role = 'manager') GROUP BY did)
SELECT p.did, p.pending_future, p.pending_past, p.first_pending_future_date, coalesce(m.n, 0) AS managers_available
FROM p LEFT JOIN m USING (did)
"""


def top_rooms_by_attendance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_rooms_by_attendance(load_tables(spark, folder))


TOP_ROOMS_BY_ATTENDANCE_SQL = f"""
WITH ah AS ({ATTENDEE_HOURS_SQL}),
r AS (SELECT floor, room, count(*) AS attendee_hours FROM ah GROUP BY ALL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY attendee_hours DESC, floor, room) AS INT) AS rank, floor, room, attendee_hours
  FROM r) WHERE rank <= 20 ORDER BY rank
"""


def busiest_employees(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.busiest_employees(load_tables(spark, folder), 2024)


BUSIEST_EMPLOYEES_SQL = f"""
WITH ah AS ({ATTENDEE_HOURS_SQL}),
r AS (SELECT eid, count(*) AS meeting_hours FROM ah WHERE year(date) = 2024 GROUP BY eid)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY meeting_hours DESC, eid) AS INT) AS rank, eid, meeting_hours FROM r)
WHERE rank <= 100 ORDER BY rank
"""


def quarantine_roster(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.quarantine_roster(load_tables(spark, folder), dt.date(2024, 3, 20))


QUARANTINE_ROSTER_SQL = """
SELECT eid, did, cc_end_date, CAST(cc_end_date - DATE '2024-03-20' AS INT) AS days_left,
       resigned_date IS NOT NULL AS resigned
FROM employees WHERE DATE '2024-03-20' BETWEEN cc_end_date - 7 AND cc_end_date
"""


def quarantine_impact_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.quarantine_impact_by_department(load_tables(spark, folder))


QUARANTINE_IMPACT_BY_DEPARTMENT_SQL = """
WITH q AS (SELECT eid, did, CAST(cc_end_date - 7 + CAST(k AS INTEGER) AS DATE) AS date
           FROM employees, range(0, 8) t(k) WHERE cc_end_date IS NOT NULL),
w AS (SELECT eid, did, date, CAST(date_trunc('week', date) AS DATE) AS week FROM q),
b AS (SELECT DISTINCT booker_eid AS eid, floor, room, date, hour FROM room_bookings),
a AS (SELECT DISTINCT eid, floor, room, date, hour FROM attendance),
p AS (SELECT did, week, count(DISTINCT eid) AS people_in_quarantine FROM w GROUP BY ALL),
bh AS (SELECT did, week, count(*) AS booked_hours FROM w JOIN b USING (eid, date) GROUP BY ALL),
ah AS (SELECT did, week, count(*) AS attended_hours FROM w JOIN a USING (eid, date) GROUP BY ALL)
SELECT p.did, p.week, p.people_in_quarantine, coalesce(bh.booked_hours, 0) AS booked_hours,
       coalesce(ah.attended_hours, 0) AS attended_hours
FROM p LEFT JOIN bh USING (did, week) LEFT JOIN ah USING (did, week)
"""


def department_headcount(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.department_headcount(load_tables(spark, folder), dt.date(2024, 12, 31))


DEPARTMENT_HEADCOUNT_SQL = """
WITH f AS (SELECT eid, bool_or(role = 'junior') j, bool_or(role = 'senior') s, bool_or(role = 'manager') m
           FROM role_members GROUP BY eid),
p AS (SELECT e.did, (e.resigned_date IS NULL OR e.resigned_date > DATE '2024-12-31') AS active,
             CASE WHEN f.m THEN 'MANAGER' WHEN f.s THEN 'SENIOR' WHEN f.j THEN 'JUNIOR' END AS kind
      FROM employees e LEFT JOIN f USING (eid)),
st AS (SELECT did, count(*) FILTER (WHERE active) AS active, count(*) FILTER (WHERE NOT active) AS resigned,
              count(*) FILTER (WHERE active AND kind = 'JUNIOR') AS active_juniors,
              count(*) FILTER (WHERE active AND kind = 'SENIOR') AS active_seniors,
              count(*) FILTER (WHERE active AND kind = 'MANAGER') AS active_managers FROM p GROUP BY did),
ro AS (SELECT did, count(*) AS rooms FROM meeting_rooms GROUP BY did),
ids AS (SELECT did FROM departments UNION SELECT did FROM employees UNION SELECT did FROM meeting_rooms)
SELECT ids.did, coalesce(st.active, 0) AS active, coalesce(st.resigned, 0) AS resigned,
       coalesce(st.active_juniors, 0) AS active_juniors, coalesce(st.active_seniors, 0) AS active_seniors,
       coalesce(st.active_managers, 0) AS active_managers, coalesce(ro.rooms, 0) AS rooms,
       ids.did IN (SELECT did FROM departments) AS known
FROM ids LEFT JOIN st USING (did) LEFT JOIN ro USING (did)
"""


def fever_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fever_daily_summary(load_tables(spark, folder))


FEVER_DAILY_SUMMARY_SQL = f"""
WITH h AS ({HEALTH_ROWS_SQL}),
d AS (SELECT DISTINCT request_id, eid, date, temp FROM health_declarations),
r AS (SELECT date, count(*) AS declarations,
             count(*) FILTER (WHERE temp IS NULL OR temp < 34 OR temp > 43 OR eid NOT IN (SELECT eid FROM employees)) AS invalid
      FROM d GROUP BY date),
c AS (SELECT date, count(*) AS people, count(*) FILTER (WHERE fever) AS fevers FROM h GROUP BY date)
SELECT r.date, r.declarations, r.invalid, coalesce(c.people, 0) AS people, coalesce(c.fevers, 0) AS fevers,
       CASE WHEN c.people > 0 THEN c.fevers / c.people END AS fever_rate
FROM r LEFT JOIN c USING (date)
"""


def declaration_coverage_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage for every month of 2023 and 2024."""
    return analytics.declaration_coverage_by_department(load_tables(spark, folder), dt.date(2023, 1, 1), dt.date(2024, 12, 1))


DECLARATION_COVERAGE_BY_DEPARTMENT_SQL = f"""
WITH h AS ({HEALTH_ROWS_SQL}),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
ed AS (SELECT e.eid, e.did, days.day FROM employees e JOIN days ON e.resigned_date IS NULL OR days.day <= e.resigned_date)
SELECT ed.did, date_trunc('month', ed.day)::DATE AS month, count(*) AS expected_days,
       count(h.eid) AS declared_days, count(h.eid) / count(*) AS coverage
FROM ed LEFT JOIN h ON h.eid = ed.eid AND h.date = ed.day
GROUP BY ALL
"""


def late_declarations(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_declarations(load_tables(spark, folder))


LATE_DECLARATIONS_SQL = """
SELECT DISTINCT request_id, eid, date, declared_at,
       CAST(CAST(timezone('UTC', declared_at) AS DATE) - date AS INT) AS days_late,
       coalesce(temp BETWEEN 34 AND 43, false) AS valid
FROM health_declarations WHERE CAST(timezone('UTC', declared_at) AS DATE) > date
"""


def late_room_requests(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_room_requests(load_tables(spark, folder))


LATE_ROOM_REQUESTS_SQL = """
WITH r AS (SELECT request_id, action, requested_at,
                  CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS delay_seconds
           FROM room_requests)
SELECT r.request_id, r.action, r.delay_seconds,
       (SELECT count(*) FROM room_requests q WHERE q.request_id < r.request_id AND q.requested_at > r.requested_at)
         AS overtaken
FROM r WHERE r.delay_seconds >= 3600
"""


def temperature_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.temperature_corrections(load_tables(spark, folder))


TEMPERATURE_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT request_id, eid, date, temp FROM health_declarations
           WHERE temp BETWEEN 34 AND 43 AND eid IN (SELECT eid FROM employees))
SELECT eid, date, count(*) AS versions, arg_min(temp, request_id) AS first_temp, arg_max(temp, request_id) AS final_temp,
       (arg_min(temp, request_id) > 37.5) <> (arg_max(temp, request_id) > 37.5) AS fever_flipped
FROM v GROUP BY eid, date HAVING count(*) >= 2
"""


def validate_room_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The requests that cannot be decided, saved as a quarantine table."""
    out = out or fresh_root(spark, "validate_room_requests")
    write_tables({"rejected_requests": analytics.validate_room_requests(load_tables(spark, folder))}, out)
    return spark.read.parquet(f"{out}/rejected_requests.parquet")


VALIDATE_ROOM_REQUESTS_SQL = f"""
WITH x AS (SELECT DISTINCT request_id FROM ({EXPAND_SLOTS_SQL})),
q AS (SELECT r.request_id, r.action,
        CASE WHEN ({_clock_sql('r.start_time')}) IS NULL OR ({_clock_sql('r.end_time')}) IS NULL THEN 'BAD_TIME'
             WHEN r.request_id NOT IN (SELECT request_id FROM x) THEN 'EMPTY_RANGE'
             WHEN NOT EXISTS (SELECT 1 FROM meeting_rooms m WHERE m.floor = r.floor AND m.room = r.room) THEN 'UNKNOWN_ROOM'
             WHEN r.eid NOT IN (SELECT eid FROM employees) THEN 'UNKNOWN_EMPLOYEE'
             WHEN r.date < CAST(timezone('UTC', r.requested_at) AS DATE) THEN 'PAST_DATE' END AS problem
      FROM room_requests r)
SELECT * FROM q WHERE problem IS NOT NULL
"""
