import datetime as dt
import os
import tempfile
import time

import pytest

from roomsafe.operators import replay
from roomsafe.sources import load_tables, read_table
from roomsafe.streaming import jobs
from roomsafe.session import fresh_root
from tests.compare import assert_same, duck


def _split_copy(spark, src, dst, table, parts, keep=None):
    """Copy ``table`` into ``parts`` files of a folder; the other tables as they are."""
    df = read_table(spark, src, table)
    df.repartition(parts).write.mode("overwrite").parquet(f"{dst}/{table}.parquet")
    for name in keep or []:
        read_table(spark, src, name).write.mode("overwrite").parquet(f"{dst}/{name}.parquet")


def test_join_admission_remembers_seats_across_batches(spark, sf0001):
    folder = tempfile.mkdtemp()
    _split_copy(
        spark, sf0001, folder, "room_requests", 3,
        keep=["departments", "employees", "role_members", "meeting_rooms", "capacity_updates", "room_bookings", "attendance", "health_declarations", "admin_requests"],
    )
    got = jobs.stream_join_admission(spark, folder, fresh_root(spark, "test-join"), max_files=1)
    assert got.count() == got.select("request_id").distinct().count()
    assert got.count() == read_table(spark, folder, "room_requests").filter("action = 'join'").count()
    assert os.path.isdir(folder)


def _verdict_rows(df):
    return {r.request_id: (r.action, r.status, r.reason) for r in df.collect()}


def test_room_request_stream_carries_state_across_batches(spark, sf0001):
    folder = tempfile.mkdtemp()
    for name in ("departments", "employees", "role_members", "meeting_rooms", "capacity_updates",
                 "room_bookings", "attendance", "health_declarations", "admin_requests"):
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    requests = read_table(spark, sf0001, "room_requests")
    bounds = [int(b) for b in requests.approxQuantile("request_id", [1 / 3, 2 / 3], 0.0)]
    parts = [
        requests.filter(f"request_id <= {bounds[0]}"),
        requests.filter(f"request_id > {bounds[0]} AND request_id <= {bounds[1]}"),
        requests.filter(f"request_id > {bounds[1]}"),
    ]
    target = f"{folder}/room_requests.parquet"
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append" if i else "errorifexists").parquet(target)
        # Later parts get later modification times, so each becomes its own micro-batch in order.
        time.sleep(1.2)
    got = jobs.stream_room_request_verdicts(spark, folder, fresh_root(spark, "test-rooms"), max_files=1)
    assert got.select("batch_id").distinct().count() == 3
    tables = load_tables(spark, sf0001)
    want = {}
    for part in parts:
        verdicts, tables = replay.process_room_requests(tables.replace(room_requests=part))
        want.update(_verdict_rows(verdicts))
    assert _verdict_rows(got) == want
