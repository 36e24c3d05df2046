"""Room demand forecast from booking history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsafe.functions.capacity import capacity_on_days
from roomsafe.sources import Tables


def room_demand_forecast(tables: Tables, first_day: dt.date | None = None, horizon_days: int = 28) -> DataFrame:
    """Booked hours per room and day for ``horizon_days`` from ``first_day``, by default the day after the last booking.

    forecast = (median company-wide booked hours of that weekday) x (the room's share of all booked hours), from all
    days before ``first_day``.  Days with over three times their weekday's median, such as a company event, don't
    count towards the shares, and a median is not moved by them.  Each room generates its own future days, and
    the capacity in force is attached per room-day.
    """
    first_day = first_day or tables.room_bookings.agg(F.date_add(F.max("date"), 1)).first()[0] or dt.date.today()
    start = F.lit(first_day).cast("date")
    hours = tables.room_bookings.filter(F.col("date") < start).select("floor", "room", "date", "hour").distinct()
    per_room = hours.groupBy("floor", "room", "date").agg(F.count("*").alias("n"))
    per_day = per_room.groupBy("date").agg(F.sum("n").alias("total")).withColumn("wd", F.weekday("date"))
    usual = per_day.groupBy("wd").agg(F.median("total").alias("usual"))
    ordinary = per_day.join(usual, "wd").filter(F.col("total") <= 3 * F.col("usual"))
    whole = ordinary.agg(F.sum("total").alias("whole"))
    share = per_room.join(ordinary.select("date"), "date", "left_semi").groupBy("floor", "room").agg(F.sum("n").alias("held"))
    share = share.join(F.broadcast(whole)).select("floor", "room", (F.col("held") / F.col("whole")).alias("share"))
    days = tables.meeting_rooms.select("floor", "room").distinct().select(
        "floor", "room", F.explode(F.sequence(start, F.date_add(start, horizon_days - 1))).alias("date")
    ).withColumn("wd", F.weekday("date"))
    expected = F.coalesce(F.col("share"), F.lit(0.0)) * F.coalesce(F.col("usual"), F.lit(0.0))
    # The weekday table has seven rows at most.
    forecast = days.join(share, ["floor", "room"], "left").join(F.broadcast(usual), "wd", "left").select(
        "floor", "room", "date", (F.col("wd") + 1).alias("weekday"), expected.cast("double").alias("forecast_booked_hours")
    )
    caps = capacity_on_days(forecast.select("floor", "room", "date"), tables.capacity_updates)
    return forecast.join(caps, ["floor", "room", "date"], "left").select(
        "floor", "room", "date", "weekday", "forecast_booked_hours", "capacity"
    )
