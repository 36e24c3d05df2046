import datetime as dt

import pytest
from pyspark.sql import functions as F
from roomsafe.operators import analytics, forecast
from roomsafe.operators.slots import expand_slots
from roomsafe.sources import load_tables


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return load_tables(spark, sf0001)


def test_forecast_beats_each_rooms_weekday_mean(tables):
    cutoff = dt.date(2024, 6, 1)
    fc = forecast.room_demand_forecast(tables, cutoff)
    counted = tables.room_bookings.select("floor", "room", "date", "hour").distinct().groupBy("floor", "room", "date").agg(F.count("*").alias("y"))
    past = counted.filter(F.col("date") < F.lit(cutoff))
    weeks = past.agg(F.datediff(F.lit(cutoff), F.min("date")) / 7).first()[0]
    mean = past.groupBy("floor", "room", (F.weekday("date") + 1).alias("weekday")).agg((F.sum("y") / weeks).alias("mean"))
    j = fc.join(counted, ["floor", "room", "date"], "left").join(mean, ["floor", "room", "weekday"], "left").fillna(0, ["y", "mean"])
    row = j.agg(
        F.avg((F.col("forecast_booked_hours") - F.col("y")) ** 2).alias("mse"), F.avg((F.col("mean") - F.col("y")) ** 2).alias("plain")
    ).first()
    assert fc.count() == tables.meeting_rooms.count() * 28
    assert row.mse < row.plain


def test_forecast_starts_after_the_last_booking(tables):
    last = tables.room_bookings.agg(F.max("date")).first()[0]
    assert forecast.room_demand_forecast(tables).agg(F.min("date")).first()[0] == last + dt.timedelta(days=1)


def test_split_room_requests_partitions_the_requests(tables):
    problems, passed = analytics.split_room_requests(tables)
    bad = {r.request_id for r in problems.select("request_id").collect()}
    good = {r.request_id for r in passed.room_requests.select("request_id").collect()}
    every = {r.request_id for r in tables.room_requests.select("request_id").collect()}
    assert bad and good
    assert bad.isdisjoint(good) and bad | good == every
    # Every passed request covers at least one hour.
    assert expand_slots(passed.room_requests).select("request_id").distinct().count() == len(good)
