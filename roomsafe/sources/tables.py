"""Declared schemas and a typed loader for the workplace tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with
an explicit schema keeps types stable (ids BIGINT, floor/room/hour INT, dates
DATE, temperatures DECIMAL(9,6)) and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Declared column types of the raw tables, as stored.
SCHEMAS: dict[str, str] = {
    "departments": "did BIGINT, dname STRING",
    "employees": (
        "eid BIGINT, did BIGINT, ename STRING, email STRING, mobile_number BIGINT, "
        "home_number BIGINT, office_number BIGINT, resigned_date DATE, cc_end_date DATE"
    ),
    "role_members": "eid BIGINT, role STRING",
    "meeting_rooms": "floor INT, room INT, rname STRING, did BIGINT",
    "capacity_updates": "manager_eid BIGINT, floor INT, room INT, date DATE, new_cap INT",
    "room_bookings": "floor INT, room INT, date DATE, hour INT, booker_eid BIGINT, approver_eid BIGINT",
    "attendance": "eid BIGINT, floor INT, room INT, date DATE, hour INT",
    "health_declarations": "request_id BIGINT, eid BIGINT, date DATE, temp DECIMAL(9,6), declared_at TIMESTAMP",
    "room_requests": (
        "request_id BIGINT, action STRING, eid BIGINT, floor INT, room INT, date DATE, "
        "start_time STRING, end_time STRING, requested_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "admin_requests": (
        "request_id BIGINT, action STRING, eid BIGINT, did BIGINT, dname STRING, floor INT, "
        "room INT, rname STRING, capacity INT, ename STRING, mobile_number BIGINT, kind STRING, "
        "effective_date DATE, requested_at TIMESTAMP"
    ),
}

# The tables that hold state (as opposed to request logs).
STATE_TABLES = (
    "departments",
    "employees",
    "role_members",
    "meeting_rooms",
    "capacity_updates",
    "room_bookings",
    "attendance",
    "health_declarations",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The workplace tables as lazy DataFrames.

    Operators that change state return a new ``Tables`` built with
    :func:`dataclasses.replace`, so a chain of operators reads like a chain of
    table versions.
    """

    departments: DataFrame
    employees: DataFrame
    role_members: DataFrame
    meeting_rooms: DataFrame
    capacity_updates: DataFrame
    room_bookings: DataFrame
    attendance: DataFrame
    health_declarations: DataFrame
    room_requests: DataFrame
    admin_requests: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        return dataclasses.replace(self, **changes)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Open every table under ``folder`` (nothing is read until an action)."""
    return Tables(**{name: read_table(spark, folder, name) for name in SCHEMAS})


def write_tables(tables: dict[str, DataFrame], folder: str, mode: str = "errorifexists") -> None:
    """Write named DataFrames as ``<folder>/<name>.parquet``.

    In the large facts the rows of a date lie together, so that date-bounded
    reads skip most files, and a crowded date gets several.
    """
    for name, df in tables.items():
        if name in ("attendance", "room_bookings") and "date" in df.columns:
            df = df.hint("rebalance", "date").sortWithinPartitions("date")
        df.write.mode(mode).parquet(f"{folder.rstrip('/')}/{name}.parquet")
