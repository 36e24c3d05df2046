"""Why booked slots are cancelled and attendees lose their seats."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsafe.operators import booking, purges, replay
from roomsafe.operators.slots import SLOT
from roomsafe.session import cut_lineage
from roomsafe.sources import Tables


def meeting_cancellations_by_cause(tables: Tables, as_of: dt.date) -> DataFrame:
    """Per day and cause: distinct slots cancelled and distinct attendance rows lost.

    Each cause is judged alone on the tables as given, so what several causes
    remove counts under each.  A cancelled slot costs all its attendees their
    hour.  ``as_of`` is the day on which quarantines are applied.
    """
    _, unbooked = booking.decide_unbookings(tables)
    left_slots, left_seats = replay.bookers_leaving(tables)
    cancelled = {"unbook": unbooked, "booker_left": left_slots, "capacity": purges.capacity_evictions(tables)}
    lost = {"booker_left": left_seats}
    purged = {
        "quarantine": purges.quarantine_purge(tables, as_of).filter("NOT blocked"),
        "fever": purges.fever_purge(tables).filter("NOT blocked"),
        "resignation": purges.resignation_purge(tables),
    }
    for cause, rows in purged.items():
        cancelled[cause] = rows.filter("kind = 'booking'")
        lost[cause] = rows.filter("kind = 'attendance'")

    def by_cause(parts: dict[str, DataFrame], cols: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [df.select(F.lit(cause).alias("cause"), *cols) for cause, df in parts.items()])

    slots = cut_lineage(by_cause(cancelled, SLOT).distinct())
    seats = tables.attendance.select("eid", *SLOT).join(slots, SLOT).unionByName(by_cause(lost, ["eid", *SLOT])).distinct()
    both = slots.select("date", "cause", F.lit(1).alias("slot"), F.lit(0).alias("seat")).unionByName(
        seats.select("date", "cause", F.lit(0).alias("slot"), F.lit(1).alias("seat"))
    )
    return both.groupBy("date", "cause").agg(F.sum("slot").alias("slots_cancelled"), F.sum("seat").alias("attendee_hours_lost"))
