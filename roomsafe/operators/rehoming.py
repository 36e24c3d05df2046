"""Free rooms for booked slots that hold more people than their room allows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsafe.functions.capacity import capacity_history
from roomsafe.operators.slots import ROOM, SLOT, session_occupancy
from roomsafe.session import cut_lineage
from roomsafe.sources import Tables

HOUR = ["date", "hour"]


def _rooms_by_size(tables: Tables, dates: DataFrame) -> DataFrame:
    """(date, floor, room, capacity, position): rooms of known size on the given dates, numbered by size, floor and room.

    Each capacity range is spread over its days, so that rooms meet the dates
    on equal values.
    """
    last = dates.agg(F.max("date").alias("last"))
    known = tables.meeting_rooms.select(*ROOM).distinct()
    caps = capacity_history(tables.capacity_updates).filter("capacity IS NOT NULL").join(known, ROOM, "left_semi")
    # ``last`` is one row.
    ranges = caps.join(F.broadcast(last), F.col("valid_from") <= F.col("last"))
    until = F.least(F.date_sub("valid_to", 1), "last")
    days = ranges.select(*ROOM, "capacity", F.explode(F.sequence("valid_from", until, F.expr("INTERVAL 1 DAY"))).alias("date"))
    by_size = Window.partitionBy("date").orderBy("capacity", *ROOM)
    return days.join(dates, "date", "left_semi").withColumn("position", F.row_number().over(by_size))


def rehome_overfull_slots(tables: Tables) -> DataFrame:
    """One row per over-full booked slot with the free room that it can move to, or NULLs.

    Within an hour, slots choose by ascending attendees, floor and room, and
    each takes the smallest sufficient room still free.  Rooms skipped by one
    slot are too small for all later ones, so with the free rooms in order of
    size, slot ``i`` takes free room ``i + max(s_j - j)`` over the slots ``j``
    up to it, where ``s_j`` free rooms are too small for slot ``j``.  That is
    a running maximum; no slot waits for another one's choice.

    Free rooms are never listed by hour.  Rooms are numbered by size once a
    day, and an hour holds only its booked rooms' numbers: before booked room
    ``b`` at position ``p_b`` lie ``p_b - b`` free ones, which turns places
    among free rooms into positions and back.
    """
    full = session_occupancy(tables.room_bookings, tables.attendance, tables.capacity_updates).filter("over_capacity")
    full = cut_lineage(full.select(*SLOT, "attendees", "capacity"))
    rooms = cut_lineage(_rooms_by_size(tables, full.select("date").distinct()))
    # Per date and number of attendees, how many rooms are too small.
    sizes = rooms.groupBy("date", F.col("capacity").cast("bigint").alias("size")).agg(F.count("*").alias("n"), F.lit(0).alias("asked"))
    asked = full.select("date", F.col("attendees").alias("size"), F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("asked")).distinct()
    smaller = F.sum("n").over(Window.partitionBy("date").orderBy("size").rangeBetween(Window.unboundedPreceding, -1))
    small = sizes.unionByName(asked).withColumn("small", F.coalesce(smaller, F.lit(0))).filter("asked = 1")
    wanted = full.join(small.select("date", F.col("size").alias("attendees"), "small"), ["date", "attendees"])

    booked = tables.room_bookings.select(*SLOT).distinct().join(full.select(*HOUR).distinct(), HOUR, "left_semi")
    booked = cut_lineage(booked.join(rooms.select("date", *ROOM, "position"), ["date", *ROOM]).select(*HOUR, "position"))
    # Booked rooms up to position ``small`` are too small as well; they come before the slot.
    slots = wanted.select(*HOUR, F.col("small").alias("position"), F.lit(1).alias("kind"), *ROOM, "attendees", "capacity")
    both = booked.withColumn("kind", F.lit(0)).unionByName(slots, allowMissingColumns=True)
    by_size = Window.partitionBy(*HOUR).orderBy("position", "kind", "attendees", *ROOM)
    upto = by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("taken", F.sum(1 - F.col("kind")).over(upto)).withColumn("slots", F.sum("kind").over(upto))
    lead = F.max(F.when(F.col("kind") == 1, F.col("position") - F.col("taken") - F.col("slots"))).over(upto)
    placed = both.withColumn("place", F.col("slots") + lead + 1).filter("kind = 1")

    # Back from places among free rooms to positions: add the booked rooms before that place.
    before = booked.withColumn("place", F.col("position") - F.row_number().over(Window.partitionBy(*HOUR).orderBy("position")))
    both = before.select(*HOUR, "place", F.lit(0).alias("kind")).unionByName(
        placed.select(*HOUR, (F.col("place") - 1).alias("place"), F.lit(1).alias("kind"), *ROOM, "attendees", "capacity"), allowMissingColumns=True
    )
    upto = Window.partitionBy(*HOUR).orderBy("place", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("position", F.col("place") + 1 + F.sum(1 - F.col("kind")).over(upto)).filter("kind = 1")
    new = rooms.select("date", "position", F.col("floor").alias("new_floor"), F.col("room").alias("new_room"), F.col("capacity").alias("new_capacity"))
    return found.join(new, ["date", "position"], "left").select(*SLOT, "attendees", "capacity", "new_floor", "new_room", "new_capacity")
