"""Audits of keys, references and schedule as counts per day, kept up to date by checking only the days that changed.

Every rule here looks at rows of one date, so the findings of a date depend on
that date's facts alone, besides the small tables of people, rooms and
capacities.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsafe.functions.roles import holders
from roomsafe.operators.quality import audit_schedule
from roomsafe.operators.slots import SLOT
from roomsafe.sources import Tables

FACTS = ("capacity_updates", "room_bookings", "attendance", "health_declarations")
KEYS = (
    ("capacity_updates", ["manager_eid", "date", "floor", "room"]),
    ("room_bookings", SLOT),
    ("room_bookings", ["booker_eid", "date", "hour"]),
    ("attendance", ["eid", *SLOT]),
    ("attendance", ["eid", "date", "hour"]),
)
FINDINGS = "audit STRING, rule STRING, findings BIGINT"


def _per_day(rows: DataFrame, audit: str, rule: str) -> DataFrame:
    return rows.groupBy("date").agg(F.count("*").alias("findings")).select("date", F.lit(audit).alias("audit"), F.lit(rule).alias("rule"), "findings")


def findings_by_day(tables: Tables, dates: DataFrame | None = None) -> DataFrame:
    """(date, audit, rule, findings) for every date and rule with a finding; with ``dates``, for these only.

    Audit ``keys`` counts values held by more than one row, ``references``
    rows that point at nothing, and ``schedule`` broken workflow rules.
    """
    chosen = {name: getattr(tables, name) if dates is None else getattr(tables, name).join(dates, "date", "left_semi") for name in FACTS}
    parts = [_per_day(chosen[name].groupBy(*key).count().filter("count > 1"), "keys", f"{name}: {','.join(key)}") for name, key in KEYS]

    people, rooms = tables.employees.select("eid"), tables.meeting_rooms.select("floor", "room")
    managers, bookers = holders(tables.role_members, "manager"), holders(tables.role_members, "booker")
    references = {
        "capacity_room": ("capacity_updates", rooms, {}), "capacity_manager": ("capacity_updates", managers, {"eid": "manager_eid"}),
        "bookings_room": ("room_bookings", rooms, {}), "bookings_booker": ("room_bookings", bookers, {"eid": "booker_eid"}),
        "bookings_approver": ("room_bookings", managers, {"eid": "approver_eid"}), "attendance_eid": ("attendance", people, {}),
        "attendance_slot": ("attendance", chosen["room_bookings"].select(*SLOT), {}), "declarations_eid": ("health_declarations", people, {}),
    }
    for rule, (name, parent, named) in references.items():
        child = chosen[name].withColumns({key: F.col(column) for key, column in named.items()}).dropna(subset=parent.columns)
        parts.append(_per_day(child.join(parent, parent.columns, "left_anti"), "references", rule))

    # The capacity log counts as a whole: older rows are in force on later days.
    schedule = audit_schedule(tables.replace(room_bookings=chosen["room_bookings"], attendance=chosen["attendance"]))
    parts.append(schedule.groupBy("date", F.lit("schedule").alias("audit"), "rule").agg(F.count("*").alias("findings")))
    return reduce(DataFrame.unionByName, parts)


def refresh_findings(tables: Tables, folder: str, dates: DataFrame | None = None) -> None:
    """Check ``dates`` (all dates with facts, if not given) and add their findings to those stored in ``folder``.

    Each call adds a run; a date's latest run counts.  A row without a rule
    marks each checked date, so that findings that are gone are replaced, too.
    """
    checked = dates if dates is not None else reduce(DataFrame.unionByName, [getattr(tables, name).select("date") for name in FACTS])
    marks = checked.select("date").dropna().distinct().select("date", F.lit("checked").alias("audit"), F.lit(None).cast("string").alias("rule"), F.lit(0).cast("long").alias("findings"))
    found = findings_by_day(tables, dates).unionByName(marks).hint("rebalance").sortWithinPartitions("date")
    found.write.parquet(f"{folder}/run={time.time_ns()}")


def stored_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The findings of each date's latest run."""
    rows = spark.read.schema(f"date DATE, {FINDINGS}, run BIGINT").parquet(folder)
    latest = rows.filter("rule IS NULL").groupBy("date").agg(F.max("run").alias("run"))
    return rows.filter("rule IS NOT NULL").join(latest, ["date", "run"], "left_semi").select("date", "audit", "rule", "findings")
