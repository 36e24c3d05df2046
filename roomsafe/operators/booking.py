"""Room requests of one kind alone: book, join, approve and unbook, decided for whole request tables.

Each operator keeps its own action from ``room_requests``, expands every
request to the hours it covers, checks the rules that depend only on the
given tables with joins, and settles what depends on earlier accepted
requests with :func:`roomsafe.functions.allocation.allocate`.  A verdict
carries the first failing rule of the earliest failing hour, judged against
the given tables plus the accepted requests with a lower id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsafe.functions.allocation import allocate
from roomsafe.functions.capacity import latest_capacity
from roomsafe.functions.health import health_rows
from roomsafe.functions.ordering import running_total
from roomsafe.functions.timecols import utc_date
from roomsafe.operators.slots import SLOT, booked_slots, expand_slots, slot_attendees
from roomsafe.session import cut_lineage
from roomsafe.sources import Tables

PERSON_HOUR = ["eid", "date", "hour"]


def _requests(tables: Tables, action: str) -> DataFrame:
    return tables.room_requests.filter(F.col("action") == F.lit(action)).withColumn("today", utc_date(F.col("requested_at")))


def _hours(req: DataFrame) -> DataFrame:
    """(request_id, eid, slot, today) per covered hour."""
    h = expand_slots(req).select("request_id", "eid", *SLOT)
    return h.join(req.select("request_id", "today"), "request_id")


def _booker_manager_flags(role_members: DataFrame) -> DataFrame:
    """(eid, is_booker, is_manager) from one pass over the role lists; a flag is TRUE or NULL."""
    role = F.col("role")
    return (
        role_members.filter(role.isin("booker", "manager"))
        .groupBy("eid")
        .agg(
            F.max(F.when(role == "booker", F.lit(True))).alias("is_booker"),
            F.max(F.when(role == "manager", F.lit(True))).alias("is_manager"),
        )
    )


def person_status(tables: Tables) -> DataFrame:
    """(eid, known, resigned_date, cc_end_date, is_booker, is_manager, emp_did)."""
    return (
        tables.employees.select("eid", F.lit(True).alias("known"), "resigned_date", "cc_end_date", F.col("did").alias("emp_did"))
        .join(_booker_manager_flags(tables.role_members), "eid", "full")
    )


def fever_today(tables: Tables, hours: DataFrame) -> DataFrame:
    """(eid, today, fever) for the callers' request days only.

    Declarations are cut to the (eid, day) pairs the requests ask about
    before the per-day upsert, so only those person-days are aggregated.
    """
    asked = hours.select("eid", F.col("today").alias("date")).distinct()
    decl = tables.health_declarations.join(asked, ["eid", "date"], "left_semi")
    return health_rows(decl, tables.employees).select("eid", F.col("date").alias("today"), "fever")


def _touching(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of a fact table whose ``cols`` match some request key.

    With few requests the key side is broadcast and the fact is filtered
    where it is read, without a shuffle; with many it is an ordinary
    shuffled semi-join on the same key the following aggregate uses.
    """
    return df.join(keys.select(*cols).distinct(), cols, "left_semi")


def quarantined(today: Column) -> Column:
    return F.coalesce(today.between(F.date_sub("cc_end_date", 7), F.col("cc_end_date")), F.lit(False))


def _first_rule(rules: list[tuple[str, Column]]) -> Column:
    """Index (1-based) of the first true rule, NULL when none holds."""
    out = F.lit(None).cast("int")
    for i, (_, cond) in reversed(list(enumerate(rules, start=1))):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(i)).otherwise(out)
    return out


def _reason_of(rh: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """(request_id, reason): first rule of the earliest failing hour."""
    names = F.array(*[F.lit(n) for n, _ in rules])
    return (
        rh.withColumn("_rule", _first_rule(rules))
        .filter(F.col("_rule").isNotNull())
        .groupBy("request_id")
        .agg(F.min(F.struct("hour", "_rule")).alias("_m"))
        .select("request_id", F.element_at(names, F.col("_m._rule")).alias("reason"))
    )


def _accepted_before(rows: DataFrame, accepted: DataFrame, by: list[str], name: str) -> DataFrame:
    """Add the number of accepted rows sharing ``by`` with a lower request id."""
    flagged = rows.join(accepted.select("request_id", F.lit(1).alias("_acc")), "request_id", "left").withColumn(
        "_acc", F.coalesce(F.col("_acc"), F.lit(0))
    )
    return running_total(flagged, "request_id", F.col("_acc"), "_upto", by=by).withColumn(
        name, F.col("_upto") - F.col("_acc")
    ).drop("_upto", "_acc")


def _resource(prefix: str, cols: list[str]) -> Column:
    return F.concat_ws("|", F.lit(prefix), *[F.col(c).cast("string") for c in cols])


def _verdicts(req: DataFrame, accepted: DataFrame, reasons: DataFrame, hours: DataFrame) -> DataFrame:
    has_hours = hours.select("request_id").distinct().withColumn("_h", F.lit(True))
    return (
        req.select("request_id")
        .join(has_hours, "request_id", "left")
        .join(accepted.select("request_id", F.lit(True).alias("_ok")), "request_id", "left")
        .join(reasons, "request_id", "left")
        .select(
            "request_id",
            F.when(F.col("_h").isNull(), F.lit("rejected")).when(F.col("_ok"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
            F.when(F.col("_h").isNull(), F.lit("INVALID_VALUE")).when(F.col("_ok").isNull(), F.col("reason")).alias("reason"),
        )
    )


def join_meeting(tables: Tables) -> tuple[DataFrame, Tables]:
    """Seat callers in every hour of their range, first come first served."""
    req = _requests(tables, "join")
    hours = cut_lineage(_hours(req))
    cap = latest_capacity(tables.capacity_updates).withColumnRenamed("capacity", "cap")
    busy = _touching(tables.attendance, hours, PERSON_HOUR).select(*PERSON_HOUR).distinct().withColumn("busy_given", F.lit(True))
    rh = cut_lineage(
        hours.join(person_status(tables), "eid", "left")
        .join(fever_today(tables, hours), ["eid", "today"], "left")
        .join(booked_slots(_touching(tables.room_bookings, hours, SLOT)).withColumn("booked", F.lit(True)), SLOT, "left")
        .join(cap, ["floor", "room"], "left")
        .join(slot_attendees(_touching(tables.attendance, hours, SLOT)), SLOT, "left")
        .join(busy, PERSON_HOUR, "left")
        .withColumn("attendees", F.coalesce(F.col("attendees"), F.lit(0)))
    )
    static = [
        F.coalesce(F.col("fever"), F.lit(False)),
        F.col("date") < F.col("today"),
        F.coalesce(F.col("approved"), F.lit(False)),
        F.col("resigned_date").isNotNull() | F.col("known").isNull(),
        F.col("cap").isNotNull() & (F.col("attendees") >= F.col("cap")),
        quarantined(F.col("today")),
        F.coalesce(F.col("busy_given"), F.lit(False)),
        F.col("booked").isNull(),
    ]
    any_static = reduce(lambda a, b: a | b, static)
    blocked = rh.filter(any_static).select("request_id").distinct()
    open_rh = rh.join(blocked, "request_id", "left_anti")
    seat = open_rh.filter(F.col("cap").isNotNull()).select(
        "request_id", _resource("S", SLOT).alias("resource"), (F.col("cap") - F.col("attendees")).alias("supply")
    )
    person = open_rh.select("request_id", _resource("P", PERSON_HOUR).alias("resource"), F.lit(1).cast("bigint").alias("supply"))
    needs = seat.select("request_id", "resource").unionByName(person.select("request_id", "resource"))
    supply = seat.select("resource", "supply").unionByName(person.select("resource", "supply")).distinct()
    decided = allocate(needs, supply)
    accepted = cut_lineage(decided.filter("accepted").select("request_id"))
    rejected_rh = rh.join(accepted, "request_id", "left_anti")
    acc_rh = rh.join(accepted, "request_id", "left_semi")
    both = rejected_rh.withColumn("_mine", F.lit(True)).unionByName(acc_rh.withColumn("_mine", F.lit(False)))
    both = _accepted_before(both, accepted, SLOT, "seats_before")
    both = _accepted_before(both, accepted, PERSON_HOUR, "busy_before").filter("_mine")
    rules = [
        ("FEVER", static[0]),
        ("PAST_DATE", static[1]),
        ("ALREADY_APPROVED", static[2]),
        ("RESIGNED", static[3]),
        ("ROOM_FULL", F.col("cap").isNotNull() & (F.col("attendees") + F.col("seats_before") >= F.col("cap"))),
        ("QUARANTINED", static[5]),
        ("PERSON_BUSY", static[6] | (F.col("busy_before") > 0)),
        ("UNKNOWN_SESSION", static[7]),
    ]
    verdicts = _verdicts(req, accepted, _reason_of(both, rules), hours)
    new_att = acc_rh.select("eid", *SLOT)
    return verdicts, tables.replace(attendance=tables.attendance.unionByName(new_att))


def book_room(tables: Tables) -> tuple[DataFrame, Tables]:
    """Book every hour of each request as pending and seat its booker, first come first served."""
    req = _requests(tables, "book")
    hours = cut_lineage(_hours(req))
    cap = latest_capacity(tables.capacity_updates).withColumnRenamed("capacity", "cap")
    rooms = tables.meeting_rooms.select("floor", "room").distinct().withColumn("room_known", F.lit(True))
    # Per caller-hour, the rooms the caller already books and attends, from one pass over both facts.
    room = F.struct("floor", "room")
    held = (
        tables.room_bookings.select(F.col("booker_eid").alias("eid"), *SLOT, F.lit(True).alias("_book"))
        .unionByName(tables.attendance.select("eid", *SLOT, F.lit(False).alias("_book")))
    )
    held = (
        _touching(held, hours, PERSON_HOUR)
        .groupBy(*PERSON_HOUR)
        .agg(
            F.collect_set(F.when(F.col("_book"), room)).alias("booked_rooms"),
            F.collect_set(F.when(~F.col("_book"), room)).alias("attended_rooms"),
        )
    )
    taken = _touching(tables.room_bookings, hours, SLOT).select(*SLOT).distinct().withColumn("slot_booked", F.lit(True))
    rh = cut_lineage(
        hours.join(person_status(tables), "eid", "left")
        .join(fever_today(tables, hours), ["eid", "today"], "left")
        .join(taken, SLOT, "left")
        .join(held, PERSON_HOUR, "left")
        .join(rooms, ["floor", "room"], "left")
        .join(cap, ["floor", "room"], "left")
    )

    def elsewhere(rooms_col: str) -> Column:
        other = F.exists(rooms_col, lambda r: (r["floor"] != F.col("floor")) | (r["room"] != F.col("room")))
        return F.coalesce(other, F.lit(False))

    other_book = elsewhere("booked_rooms")
    other_att = elsewhere("attended_rooms")
    static = {
        "FEVER": F.coalesce(F.col("fever"), F.lit(False)),
        "NOT_BOOKER": F.col("is_booker").isNull() | F.col("known").isNull(),
        "PAST_DATE": F.col("date") < F.col("today"),
        "RESIGNED": F.col("resigned_date").isNotNull(),
        "QUARANTINED": quarantined(F.col("today")),
        "SLOT_TAKEN": F.coalesce(F.col("slot_booked"), F.lit(False)),
        "BOOKS_OTHER": other_book,
        "UNKNOWN_ROOM": F.col("room_known").isNull(),
        "ROOM_FULL": F.coalesce(F.col("cap") <= 0, F.lit(False)),
        "ATTENDS_OTHER": other_att,
    }
    any_static = reduce(lambda a, b: a | b, static.values())
    blocked = rh.filter(any_static).select("request_id").distinct()
    open_rh = rh.join(blocked, "request_id", "left_anti")
    needs = open_rh.select("request_id", _resource("S", SLOT).alias("resource")).unionByName(
        open_rh.select("request_id", _resource("P", PERSON_HOUR).alias("resource"))
    )
    supply = needs.select("resource").distinct().withColumn("supply", F.lit(1).cast("bigint"))
    accepted = cut_lineage(allocate(needs, supply).filter("accepted").select("request_id"))
    rejected_rh = rh.join(accepted, "request_id", "left_anti")
    acc_rh = rh.join(accepted, "request_id", "left_semi")
    both = rejected_rh.withColumn("_mine", F.lit(True)).unionByName(acc_rh.withColumn("_mine", F.lit(False)))
    both = _accepted_before(both, accepted, SLOT, "slot_before")
    both = _accepted_before(both, accepted, PERSON_HOUR, "busy_before").filter("_mine")
    rules = [
        ("FEVER", static["FEVER"]),
        ("NOT_BOOKER", static["NOT_BOOKER"]),
        ("PAST_DATE", static["PAST_DATE"]),
        ("RESIGNED", static["RESIGNED"]),
        ("QUARANTINED", static["QUARANTINED"]),
        ("SLOT_TAKEN", static["SLOT_TAKEN"] | (F.col("slot_before") > 0)),
        ("PERSON_BUSY", static["BOOKS_OTHER"] | (F.col("busy_before") > 0)),
        ("UNKNOWN_ROOM", static["UNKNOWN_ROOM"]),
        ("ROOM_FULL", static["ROOM_FULL"]),
        ("PERSON_BUSY", static["ATTENDS_OTHER"]),
    ]
    verdicts = _verdicts(req, accepted, _reason_of(both, rules), hours)
    new_books = acc_rh.select(*SLOT, F.col("eid").alias("booker_eid"), F.lit(None).cast("bigint").alias("approver_eid"))
    new_att = acc_rh.select("eid", *SLOT)
    return verdicts, tables.replace(
        room_bookings=tables.room_bookings.unionByName(new_books), attendance=tables.attendance.unionByName(new_att)
    )


def approve_meeting(tables: Tables) -> tuple[DataFrame, Tables]:
    """Approve every booked hour of each request's range, first valid request per slot winning."""
    req = _requests(tables, "approve")
    hours = cut_lineage(_hours(req))
    room_did = tables.meeting_rooms.select("floor", "room", F.col("did").alias("room_did")).dropDuplicates(["floor", "room"])
    rh = cut_lineage(
        hours.join(booked_slots(_touching(tables.room_bookings, hours, SLOT)), SLOT)
        .join(person_status(tables), "eid", "left")
        .join(room_did, ["floor", "room"], "left")
    )
    static = [
        ("NOT_MANAGER", F.col("is_manager").isNull()),
        ("WRONG_DEPARTMENT", F.col("room_did").isNull() | F.col("emp_did").isNull() | (F.col("emp_did") != F.col("room_did"))),
        ("NOT_FUTURE", F.col("date") <= F.col("today")),
        ("RESIGNED", F.col("resigned_date").isNotNull()),
        ("ALREADY_APPROVED", F.col("approved")),
    ]
    any_static = reduce(lambda a, b: a | b, [c for _, c in static])
    blocked = rh.filter(any_static).select("request_id").distinct()
    open_rh = rh.join(blocked, "request_id", "left_anti")
    needs = open_rh.select("request_id", _resource("A", SLOT).alias("resource"))
    supply = needs.select("resource").distinct().withColumn("supply", F.lit(1).cast("bigint"))
    accepted_booked = cut_lineage(allocate(needs, supply).filter("accepted").select("request_id"))
    rejected_rh = rh.join(accepted_booked, "request_id", "left_anti")
    acc_rh = rh.join(accepted_booked, "request_id", "left_semi")
    both = rejected_rh.withColumn("_mine", F.lit(True)).unionByName(acc_rh.withColumn("_mine", F.lit(False)))
    both = _accepted_before(both, accepted_booked, SLOT, "appr_before").filter("_mine")
    rules = static[:4] + [("ALREADY_APPROVED", F.col("approved") | (F.col("appr_before") > 0))]
    reasons = _reason_of(both, rules)
    # Requests with hours but no booked hour are accepted and approve nothing.
    touched = rh.select("request_id").distinct()
    accepted = accepted_booked.unionByName(hours.select("request_id").distinct().join(touched, "request_id", "left_anti"))
    counts = acc_rh.groupBy("request_id").agg(F.count("*").alias("approved_slots"))
    verdicts = (
        _verdicts(req, accepted, reasons, hours)
        .join(counts, "request_id", "left")
        .withColumn("approved_slots", F.coalesce(F.col("approved_slots"), F.lit(0)).cast("bigint"))
    )
    approvals = acc_rh.select(*SLOT, F.col("eid").alias("new_approver"))
    rb = tables.room_bookings.join(approvals, SLOT, "left").withColumn(
        "approver_eid", F.coalesce(F.col("new_approver"), F.col("approver_eid"))
    )
    return verdicts, tables.replace(room_bookings=rb.select(*tables.room_bookings.columns))


def decide_unbookings(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Verdicts of the unbook requests, and the bookings (booker_eid, slot) that they remove.

    A booking already removed by an earlier accepted request no longer
    counts.  Requests are settled in rounds: a request waits only while an
    earlier undecided request covers one of its bookings dated on or before
    its day.
    """
    req = _requests(tables, "unbook")
    hours = cut_lineage(_hours(req))
    own = _touching(tables.room_bookings.withColumnRenamed("booker_eid", "eid"), hours, ["eid", *SLOT]).select("eid", *SLOT).distinct()
    cover = cut_lineage(hours.join(own, ["eid", *SLOT]).withColumn("threat", F.col("date") <= F.col("today")))
    key = ["eid", *SLOT]
    spark = req.sparkSession
    status = spark.createDataFrame([], "request_id BIGINT, accepted BOOLEAN")
    undecided = cover.filter("threat").select("request_id").distinct()
    status = status.unionByName(
        hours.select("request_id").distinct().join(undecided, "request_id", "left_anti").select("request_id", F.lit(True).alias("accepted"))
    )
    status = cut_lineage(status)
    while not undecided.isEmpty():
        rows = cover.join(status, "request_id", "left")
        rows = running_total(rows, "request_id", F.coalesce(F.col("accepted").cast("int"), F.lit(0)), "acc_upto", by=key)
        rows = running_total(rows, "request_id", F.col("accepted").isNull().cast("int"), "und_upto", by=key)
        view = rows.join(undecided, "request_id", "left_semi").filter("threat").select(
            "request_id",
            (F.col("acc_upto") > 0).alias("neutral"),
            ((F.col("acc_upto") == 0) & (F.col("und_upto") == 1)).alias("alive"),
        )
        verdict = cut_lineage(
            view.groupBy("request_id")
            .agg(F.max(F.col("alive").cast("int")).alias("a"), F.min(F.col("neutral").cast("int")).alias("n"))
            .select("request_id", F.when(F.col("a") == 1, F.lit(False)).when(F.col("n") == 1, F.lit(True)).alias("accepted"))
            .filter(F.col("accepted").isNotNull())
        )
        status = cut_lineage(status.unionByName(verdict))
        undecided = cut_lineage(undecided.join(verdict, "request_id", "left_anti"))
    accepted = status.filter("accepted").select("request_id")
    acc_cover = cover.join(accepted, "request_id", "left_semi")
    first = acc_cover.groupBy(*key).agg(F.min("request_id").alias("request_id"))
    counts = first.groupBy("request_id").agg(F.count("*").alias("removed_slots"))
    reasons = status.filter(~F.col("accepted")).select("request_id", F.lit("NOT_FUTURE").alias("reason"))
    verdicts = (
        _verdicts(req, accepted, reasons, hours)
        .join(counts, "request_id", "left")
        .withColumn(
            "removed_slots", F.when(F.col("status") == "accepted", F.coalesce(F.col("removed_slots"), F.lit(0))).otherwise(0).cast("bigint")
        )
    )
    return verdicts, first.select(F.col("eid").alias("booker_eid"), *SLOT)


def unbook_room(tables: Tables) -> tuple[DataFrame, Tables]:
    """Remove callers' own bookings in range; refuse when a remaining one is today or earlier."""
    verdicts, gone = decide_unbookings(tables)
    rb = tables.room_bookings.join(gone, ["booker_eid", *SLOT], "left_anti")
    emptied = cut_lineage(gone.select(*SLOT).distinct().join(rb.select(*SLOT), SLOT, "left_anti"))
    att = tables.attendance.join(emptied, SLOT, "left_anti")
    return verdicts, tables.replace(
        room_bookings=rb.select(*tables.room_bookings.columns), attendance=att.select(*tables.attendance.columns)
    )


def request_outcome_summary(verdicts: DataFrame, room_requests: DataFrame) -> DataFrame:
    """Per action, request day (UTC) and reason: accepted, rejected and no-op counts."""
    day = room_requests.select("request_id", utc_date(F.col("requested_at")).alias("day"))
    return (
        verdicts.join(day, "request_id")
        .groupBy("action", "day", "status", "reason")
        .agg(F.count("*").alias("requests"))
    )
