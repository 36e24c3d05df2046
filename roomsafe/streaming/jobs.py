"""The streaming jobs: health upsert, fever alerts, capacity evictions, declarations per hour, join admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsafe.functions.health import is_fever, temp_in_range, valid_declarations
from roomsafe.operators import booking, replay
from roomsafe.operators.slots import SLOT, expand_slots, slot_attendees
from roomsafe.operators.tracing import approved_known_slots, window_dates
from roomsafe.session import cut_lineage
from roomsafe.sources import load_tables, read_table
from roomsafe.streaming.runner import latest_per_key, read_dates, read_sink, run_available, run_lowest, save_by_date, table_stream

SEAT_SCHEMA = "eid BIGINT, floor INT, room INT, date DATE, hour INT"
HEALTH_SCHEMA = "eid BIGINT, date DATE, temp DECIMAL(9,6), request_id BIGINT"


def stream_health_upsert(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep the health table current from the declarations stream.

    The state store holds, per (eid, date), the declaration with the highest
    request id seen so far; no watermark, because corrections of any age
    count.  Rejected declarations go to their own append-only sink.
    Returns (health table, rejected declarations).
    """
    known = read_table(spark, folder, "employees").select("eid").distinct().withColumn("known", F.lit(True))
    flagged = table_stream(spark, folder, "health_declarations", max_files).join(known, "eid", "left")
    valid = temp_in_range(F.col("temp")) & F.col("known").isNotNull()
    upserts = flagged.filter(valid).groupBy("eid", "date").agg(
        F.max_by("temp", "request_id").alias("temp"), F.max("request_id").alias("request_id")
    )
    health_sink = run_available(upserts, root, "health", "update")
    reason = F.when(~F.coalesce(temp_in_range(F.col("temp")), F.lit(False)), F.lit("INVALID_VALUE")).otherwise(F.lit("UNKNOWN_EMPLOYEE"))
    rejected = flagged.filter(~F.coalesce(valid, F.lit(False))).select(
        "request_id", "eid", "date", "temp", "declared_at", reason.alias("reason")
    )
    rejected_sink = run_available(rejected, root, "rejected", "append")
    health = latest_per_key(read_sink(spark, health_sink, HEALTH_SCHEMA), ["eid", "date"]).select(
        "eid", "date", "temp", is_fever(F.col("temp")).alias("fever"), "request_id"
    )
    rejects = read_sink(
        spark, rejected_sink, "request_id BIGINT, eid BIGINT, date DATE, temp DECIMAL(9,6), declared_at TIMESTAMP, reason STRING"
    ).drop("batch_id").dropDuplicates(["request_id"])
    return health, rejects


def stream_fever_contacts(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Contact alerts as fever declarations arrive, traced against static attendance and bookings.

    Each alert is written by the first micro-batch that raises it, and again
    only if a declaration with a lower request id arrives later.
    """
    t = load_tables(spark, folder)
    declarations = table_stream(spark, folder, "health_declarations", max_files)
    fevers = valid_declarations(declarations, t.employees).filter(is_fever(F.col("temp"))).select("request_id", "eid", F.col("date").alias("trace_date"))
    window = F.explode(window_dates(F.col("trace_date"))).alias("date")
    seats = t.attendance.select("eid", *SLOT).distinct()
    sites = fevers.select("*", window).join(seats, ["eid", "date"]).join(approved_known_slots(t), SLOT, "left_semi")
    met = sites.drop("date").select("*", window).join(seats.withColumnRenamed("eid", "cc_eid"), SLOT).filter(F.col("cc_eid") != F.col("eid"))
    alerts = met.select(F.col("eid").alias("index_eid"), "trace_date", "cc_eid", F.col("request_id").alias("first_request_id"))
    return run_lowest(alerts, root, "alerts", "index_eid BIGINT, trace_date DATE, cc_eid BIGINT, first_request_id BIGINT")


def stream_capacity_evictions(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Slots cancelled as capacity changes arrive, against static bookings and attendance.

    Each slot is written once, and again only if a change with an earlier
    date arrives later.
    """
    t = load_tables(spark, folder)
    booked = t.room_bookings.select(*SLOT).distinct().join(slot_attendees(t.attendance), SLOT, "left").fillna(0, ["attendees"])
    changes = table_stream(spark, folder, "capacity_updates", max_files).select("floor", "room", F.col("date").alias("first_change_date"), "new_cap")
    full = changes.join(booked, ["floor", "room"]).filter((F.col("first_change_date") <= F.col("date")) & (F.col("attendees") > F.col("new_cap")))
    return run_lowest(full, root, "evictions", "floor INT, room INT, date DATE, hour INT, attendees BIGINT, first_change_date DATE")


def stream_declarations_per_hour(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Declarations per hour of sending, counting late arrivals into their own hour.

    Exact repeats are dropped by request id in the state store; without a
    watermark every window stays open, which is what counting arbitrarily
    late rows requires.
    """
    counts = (
        table_stream(spark, folder, "health_declarations", max_files)
        .dropDuplicates(["request_id"])
        .groupBy(F.window("declared_at", "1 hour").alias("w"))
        .agg(
            F.count("*").alias("declarations"),
            F.count(F.when(temp_in_range(F.col("temp")), 1)).alias("valid"),
            F.count(F.when(temp_in_range(F.col("temp")) & is_fever(F.col("temp")), 1)).alias("fevers"),
        )
        .select(F.col("w.start").alias("window_start"), "declarations", "valid", "fevers")
    )
    sink = run_available(counts, root, "per_hour", "update")
    return latest_per_key(
        read_sink(spark, sink, "window_start TIMESTAMP, declarations BIGINT, valid BIGINT, fevers BIGINT"), ["window_start"]
    )


def _accepted_hours(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    return expand_slots(requests).join(verdicts.filter("status = 'accepted'"), "request_id", "left_semi")


def stream_join_admission(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Admit join requests micro-batch by micro-batch, remembering seats across batches.

    Each batch is decided first come first served against the given
    attendance plus the seats that earlier batches granted.  Those are saved
    by month and read for the requested dates only, so a batch does not get
    slower with all that came before.  Only batches before the current one
    count, so a replay sees the same state.
    """
    base = load_tables(spark, folder)
    seats_sink = f"{root}/seats"
    verdict_sink = f"{root}/verdicts"

    def decide(batch: DataFrame, batch_id: int) -> None:
        earlier = read_dates(batch, seats_sink, SEAT_SCHEMA, batch_id)
        tables = base.replace(
            room_requests=batch,
            attendance=base.attendance.unionByName(earlier.select(*base.attendance.columns)),
        )
        verdicts = cut_lineage(booking.join_meeting(tables)[0])
        granted = _accepted_hours(batch, verdicts).select("eid", *SLOT)
        save_by_date(granted, seats_sink, batch_id)
        verdicts.write.mode("overwrite").parquet(f"{verdict_sink}/batch_id={batch_id}")

    query = (
        table_stream(spark, folder, "room_requests", max_files)
        .filter(F.col("action") == "join")
        .writeStream.foreachBatch(decide)
        .option("checkpointLocation", f"{root}/_checkpoints/join_admission")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_sink(spark, verdict_sink, "request_id BIGINT, status STRING, reason STRING")


def stream_room_request_verdicts(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Decide all room requests per micro-batch and keep bookings and attendance current.

    A batch saves the slots that its accepted requests cover, with all their
    bookings and attendance afterwards, by month.  A later batch reads the
    dates it asks for, takes each such slot from the latest batch before it,
    and all others from the given tables, so replays are idempotent.
    """
    base = load_tables(spark, folder)
    verdict_sink = f"{root}/verdicts"
    facts = {
        "room_bookings": "floor INT, room INT, date DATE, hour INT, booker_eid BIGINT, approver_eid BIGINT",
        "attendance": SEAT_SCHEMA,
    }

    def decide(batch: DataFrame, batch_id: int) -> None:
        changed = read_dates(batch, f"{root}/slots", "floor INT, room INT, date DATE, hour INT", batch_id)
        changed = changed.groupBy(*SLOT).agg(F.max("batch_id").alias("batch_id"))
        current = {}
        for name, schema in facts.items():
            given = getattr(base, name)
            kept = read_dates(batch, f"{root}/{name}", schema, batch_id).join(changed, [*SLOT, "batch_id"], "left_semi")
            current[name] = given.join(changed, SLOT, "left_anti").select(*given.columns).unionByName(kept.select(*given.columns))
        verdicts, new = replay.process_room_requests(base.replace(room_requests=batch, **current))
        slots = cut_lineage(_accepted_hours(batch, verdicts).select(*SLOT).distinct())
        for name in facts:
            save_by_date(getattr(new, name).join(slots, SLOT, "left_semi"), f"{root}/{name}", batch_id)
        save_by_date(slots, f"{root}/slots", batch_id)
        verdicts.write.mode("overwrite").parquet(f"{verdict_sink}/batch_id={batch_id}")

    query = (
        table_stream(spark, folder, "room_requests", max_files)
        .writeStream.foreachBatch(decide)
        .option("checkpointLocation", f"{root}/_checkpoints/room_requests")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_sink(spark, verdict_sink, "request_id BIGINT, action STRING, status STRING, reason STRING")
