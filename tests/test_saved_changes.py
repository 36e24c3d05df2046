import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roomsafe.operators import booking, replay
from roomsafe.plans import booking as booking_plans
from roomsafe.plans import tracing as tracing_plans
from roomsafe.sources import load_changes, load_tables, save_changes
from roomsafe.sources.changes import changed_dates


def assert_same_rows(got, want):
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.fixture
def out() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="saved-changes-"), "run")


@pytest.mark.parametrize(
    "which,plan,job",
    [("sf0001", booking_plans.unbook_room, booking.unbook_room), ("odd", booking_plans.room_request_processing, replay.process_room_requests)],
    ids=["unbook", "all_kinds"],
)
def test_saved_bookings_and_attendance_are_those_of_the_job(spark, request, out, which, plan, job):
    folder = request.getfixturevalue(which)
    plan(spark, folder, out)
    before = load_tables(spark, folder)
    saved, (_, after) = load_changes(before, out), job(before)
    assert_same_rows(saved.room_bookings, after.room_bookings)
    assert_same_rows(saved.attendance, after.attendance)
    assert saved.employees is before.employees


def test_purged_rows_are_not_in_the_saved_tables(spark, sf0001, out):
    found = tracing_plans.resignation_purge(spark, sf0001, out)
    saved = load_changes(load_tables(spark, sf0001), out)
    gone = found.filter("kind = 'attendance'").select("eid", "floor", "room", "date", "hour")
    assert gone.count() > 0
    assert saved.attendance.join(gone, gone.columns, "left_semi").isEmpty()


def test_only_changed_dates_are_written(spark, sf0001, out):
    before = load_tables(spark, sf0001)
    first, second = [r.date for r in before.attendance.select("date").distinct().orderBy("date").limit(2).collect()]
    emptied = before.attendance.filter(F.col("date") != F.lit(first))
    swapped = emptied.withColumn("hour", F.when(F.col("date") == F.lit(second), 23 - F.col("hour")).otherwise(F.col("hour")).cast("int"))
    after = before.replace(attendance=swapped)
    assert {r.changed_date for r in changed_dates(before.attendance, swapped).collect()} == {first, second}
    save_changes(before, after, out)
    assert {r.date for r in spark.read.parquet(f"{out}/attendance.parquet").select("date").distinct().collect()} == {second}
    assert_same_rows(load_changes(before, out).attendance, swapped)
