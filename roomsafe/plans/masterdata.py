"""Standard runs of the master-data request jobs over the admin request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsafe.operators import admin_replay, masterdata
from roomsafe.plans.saving import run_and_save


def add_department(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "add_department", masterdata.add_department, out)


ADD_DEPARTMENT_SQL = """
WITH r AS (SELECT * FROM admin_requests WHERE action = 'add_department'),
v AS (SELECT did, min(request_id) AS first_id FROM r
      WHERE did IS NOT NULL AND coalesce(length(dname) <= 50, true) AND did NOT IN (SELECT did FROM departments) GROUP BY did),
x AS (SELECT r.request_id,
        CASE WHEN r.did IS NULL OR coalesce(length(r.dname) > 50, false) THEN 'INVALID_VALUE'
             WHEN r.did IN (SELECT did FROM departments) OR v.first_id < r.request_id THEN 'DUPLICATE_KEY' END AS reason
      FROM r LEFT JOIN v USING (did))
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM x
"""


def remove_department(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "remove_department", masterdata.remove_department, out)


REMOVE_DEPARTMENT_SQL = """
WITH r AS (SELECT * FROM admin_requests WHERE action = 'remove_department'),
b AS (SELECT r.request_id, r.did, r.did IN (SELECT did FROM departments) AS known,
        CASE WHEN EXISTS (SELECT 1 FROM employees e WHERE e.did = r.did AND e.resigned_date IS NULL) THEN 'HAS_EMPLOYEES'
             WHEN EXISTS (SELECT 1 FROM meeting_rooms m WHERE m.did = r.did) THEN 'HAS_ROOMS'
             WHEN EXISTS (SELECT 1 FROM employees e WHERE e.did = r.did) THEN 'HAS_FORMER_EMPLOYEES' END AS block
      FROM r),
f AS (SELECT did, min(request_id) AS first_id FROM b WHERE known AND block IS NULL GROUP BY did)
SELECT b.request_id,
  CASE WHEN NOT coalesce(b.known, false) OR f.first_id < b.request_id THEN 'noop'
       WHEN b.block IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS status,
  CASE WHEN coalesce(b.known, false) AND NOT coalesce(f.first_id < b.request_id, false) THEN b.block END AS reason
FROM b LEFT JOIN f USING (did)
"""


def add_room(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "add_room", masterdata.add_room, out)


ADD_ROOM_SQL = """
WITH r AS (SELECT * FROM admin_requests WHERE action = 'add_room'),
s AS (SELECT r.*, e.did AS mgr_did,
        r.floor IS NULL OR r.room IS NULL OR r.did IS NULL OR coalesce(length(r.rname) > 50, false) AS invalid,
        EXISTS (SELECT 1 FROM meeting_rooms m WHERE m.floor = r.floor AND m.room = r.room) AS present,
        CASE WHEN r.did NOT IN (SELECT did FROM departments) THEN 'UNKNOWN_DEPARTMENT'
             WHEN r.eid NOT IN (SELECT eid FROM role_members WHERE role = 'manager') OR r.eid IS NULL THEN 'NOT_MANAGER'
             WHEN e.did IS NULL OR e.did <> r.did THEN 'WRONG_DEPARTMENT' END AS static
      FROM r LEFT JOIN employees e ON e.eid = r.eid),
f AS (SELECT floor, room, min(request_id) AS first_id FROM s WHERE NOT invalid AND static IS NULL AND NOT present GROUP BY floor, room),
x AS (SELECT s.request_id, CASE WHEN invalid THEN 'INVALID_VALUE'
                               WHEN present OR f.first_id < s.request_id THEN 'DUPLICATE_KEY' ELSE static END AS reason
      FROM s LEFT JOIN f ON f.floor = s.floor AND f.room = s.room)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM x
"""


def add_employee(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "add_employee", admin_replay.add_employee, out)


def remove_employee(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "remove_employee", masterdata.remove_employee, out)


REMOVE_EMPLOYEE_SQL = """
WITH r AS (SELECT * FROM admin_requests WHERE action = 'remove_employee' AND eid IN (SELECT eid FROM employees)),
l AS (SELECT eid, max(request_id) AS request_id FROM r GROUP BY eid)
SELECT l.eid, r.effective_date AS resigned_date, e.resigned_date AS previous_resigned_date, l.request_id
FROM l JOIN r USING (request_id) JOIN employees e ON e.eid = l.eid
"""


def change_capacity(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return run_and_save(spark, folder, "change_capacity", masterdata.change_capacity, out)
