"""Key changes and deletions carried to dependent rows, as the schema's references say.

Cascading references: roles, declarations and bookings follow an employee;
bookings and their attendance follow a room.  Restricting references block
the change: attendance, approvals and the capacity log for an employee, the
capacity log for a room.  A person holding a role cannot be hard-deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsafe.operators.quality import key_text
from roomsafe.operators.slots import SLOT
from roomsafe.sources import Tables

# Restricting references of an employee id, in the order they are reported.
EMPLOYEE_BLOCKERS = ("ATTENDANCE", "APPROVALS", "CAPACITY_LOG")


def _employee_blockers(tables: Tables) -> DataFrame:
    """(eid, reason) of the first restricting reference holding each id."""
    refs = [
        tables.attendance.select("eid").distinct().withColumn("o", F.lit(0)),
        tables.room_bookings.select(F.col("approver_eid").alias("eid")).filter(F.col("eid").isNotNull()).distinct().withColumn("o", F.lit(1)),
        tables.capacity_updates.select(F.col("manager_eid").alias("eid")).distinct().withColumn("o", F.lit(2)),
    ]
    names = F.array(*[F.lit(n) for n in EMPLOYEE_BLOCKERS])
    return reduce(DataFrame.unionByName, refs).groupBy("eid").agg(F.min("o").alias("o")).select(
        "eid", F.element_at(names, F.col("o") + 1).alias("reason")
    )


def cascade_rekey(tables: Tables, offset: int = 5_000_000_000) -> tuple[DataFrame, Tables]:
    """Renumber every employee to ``eid + offset`` where no restricting reference holds the id.

    Returns the per-employee report and the tables with new ids in employees,
    role lists, declarations and bookers.
    """
    blockers = _employee_blockers(tables)
    moved = reduce(
        DataFrame.unionByName,
        [
            tables.role_members.select("eid"),
            tables.health_declarations.select("eid"),
            tables.room_bookings.select(F.col("booker_eid").alias("eid")),
        ],
    ).groupBy("eid").agg(F.count("*").alias("moved"))
    report = (
        tables.employees.select(F.col("eid").alias("old_eid"))
        .join(blockers.withColumnRenamed("eid", "old_eid"), "old_eid", "left")
        .join(moved.withColumnRenamed("eid", "old_eid"), "old_eid", "left")
        .select(
            "old_eid",
            (F.col("old_eid") + F.lit(offset)).alias("new_eid"),
            F.when(F.col("reason").isNull(), F.lit("rekeyed")).otherwise(F.lit("blocked")).alias("status"),
            "reason",
            F.when(F.col("reason").isNull(), F.coalesce(F.col("moved"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("moved_rows"),
        )
    )
    mapping = report.filter(F.col("status") == "rekeyed").select("old_eid", "new_eid")

    def remap(df: DataFrame, col: str) -> DataFrame:
        m = mapping.withColumnRenamed("old_eid", col)
        out = df.join(m, col, "left").withColumn(col, F.coalesce(F.col("new_eid"), F.col(col)))
        return out.select(*df.columns)

    new = tables.replace(
        employees=remap(tables.employees, "eid"),
        role_members=remap(tables.role_members, "eid"),
        health_declarations=remap(tables.health_declarations, "eid"),
        room_bookings=remap(tables.room_bookings, "booker_eid"),
    )
    return report, new


def cascade_delete(tables: Tables, rooms: DataFrame, people: DataFrame) -> tuple[DataFrame, Tables]:
    """Hard-delete rooms (floor, room) and employees (eid) with their dependants.

    A room is blocked while the capacity log refers to it; otherwise its
    bookings and their attendance go.  An employee is blocked while holding a
    role (HAS_ROLE) or while attendance, approvals or the capacity log refer
    to them; otherwise their declarations and the bookings they made go, and
    with a booking the attendance of its slot once no booking of the slot is
    left.  The report has one row per requested key with the rows removed.
    """
    room_keys = rooms.select("floor", "room").distinct().join(tables.meeting_rooms.select("floor", "room"), ["floor", "room"], "left_semi")
    logged = tables.capacity_updates.select("floor", "room").distinct().withColumn("logged", F.lit(True))
    room_verdict = room_keys.join(logged, ["floor", "room"], "left").withColumn(
        "reason", F.when(F.col("logged").isNotNull(), F.lit("CAPACITY_LOG"))
    )
    gone_rooms = room_verdict.filter(F.col("reason").isNull()).select("floor", "room")
    gone_slots = tables.room_bookings.select(*SLOT).distinct().join(gone_rooms, ["floor", "room"], "left_semi")
    slot_counts = gone_slots.groupBy("floor", "room").agg(F.count("*").alias("sessions"))
    att_counts = tables.attendance.join(gone_rooms, ["floor", "room"], "left_semi").groupBy("floor", "room").agg(
        F.count("*").alias("attendance")
    )
    room_report = (
        room_verdict.join(slot_counts, ["floor", "room"], "left")
        .join(att_counts, ["floor", "room"], "left")
        .select(
            F.lit("room").alias("kind"),
            key_text(["floor", "room"]).alias("key_text"),
            F.when(F.col("reason").isNull(), F.lit("deleted")).otherwise(F.lit("blocked")).alias("status"),
            "reason",
            F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("removed_sessions"),
            F.coalesce(F.col("attendance"), F.lit(0)).cast("bigint").alias("removed_attendance"),
            F.lit(0).cast("bigint").alias("removed_declarations"),
        )
    )
    person_keys = people.select("eid").distinct().join(tables.employees.select("eid"), "eid", "left_semi")
    with_role = tables.role_members.select("eid").distinct().withColumn("has_role", F.lit(True))
    person_verdict = (
        person_keys.join(with_role, "eid", "left")
        .join(_employee_blockers(tables).withColumnRenamed("reason", "ref"), "eid", "left")
        .withColumn("reason", F.when(F.col("has_role").isNotNull(), F.lit("HAS_ROLE")).otherwise(F.col("ref")))
    )
    gone_people = person_verdict.filter(F.col("reason").isNull()).select("eid")
    decl_counts = tables.health_declarations.join(gone_people, "eid", "left_semi").groupBy("eid").agg(F.count("*").alias("decl"))
    # Bookings made by deleted people, and the slots that no booking holds afterwards.
    room_kept = tables.room_bookings.join(gone_rooms, ["floor", "room"], "left_anti")
    their = room_kept.join(gone_people.withColumnRenamed("eid", "booker_eid"), "booker_eid", "left_semi")
    bookings = room_kept.join(their.select("booker_eid").distinct(), "booker_eid", "left_anti")
    their_slots = their.select("booker_eid", *SLOT).distinct()
    session_counts = their_slots.groupBy("booker_eid").agg(F.count("*").alias("sess"))
    # An emptied slot's attendance is reported once, under its lowest deleted booker.
    emptied = (
        their_slots.groupBy(*SLOT)
        .agg(F.min("booker_eid").alias("booker_eid"))
        .join(bookings.select(*SLOT).distinct(), SLOT, "left_anti")
    )
    attendance = tables.attendance.join(gone_rooms, ["floor", "room"], "left_anti")
    emptied_att = attendance.join(emptied, SLOT).groupBy("booker_eid").agg(F.count("*").alias("att"))
    person_report = (
        person_verdict.join(decl_counts, "eid", "left")
        .join(session_counts.withColumnRenamed("booker_eid", "eid"), "eid", "left")
        .join(emptied_att.withColumnRenamed("booker_eid", "eid"), "eid", "left")
    ).select(
        F.lit("employee").alias("kind"),
        key_text(["eid"]).alias("key_text"),
        F.when(F.col("reason").isNull(), F.lit("deleted")).otherwise(F.lit("blocked")).alias("status"),
        "reason",
        F.coalesce(F.col("sess"), F.lit(0)).cast("bigint").alias("removed_sessions"),
        F.coalesce(F.col("att"), F.lit(0)).cast("bigint").alias("removed_attendance"),
        F.coalesce(F.col("decl"), F.lit(0)).cast("bigint").alias("removed_declarations"),
    )
    new = tables.replace(
        meeting_rooms=tables.meeting_rooms.join(gone_rooms, ["floor", "room"], "left_anti").select(*tables.meeting_rooms.columns),
        room_bookings=bookings.select(*tables.room_bookings.columns),
        attendance=attendance.join(emptied.select(*SLOT).distinct(), SLOT, "left_anti").select(*tables.attendance.columns),
        employees=tables.employees.join(gone_people, "eid", "left_anti").select(*tables.employees.columns),
        health_declarations=tables.health_declarations.join(gone_people, "eid", "left_anti").select(
            *tables.health_declarations.columns
        ),
    )
    return room_report.unionByName(person_report), new
