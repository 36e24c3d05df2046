"""Clock texts of room requests, and the size of the code that reads them."""

import re

from pyspark.sql import functions as F

from roomsafe.functions.timecols import clock_seconds
from roomsafe.operators import replay
from roomsafe.sources import load_tables

# Made up for this test.
READABLE = {"9:00:00": 32400, "09:05": 32700, " 23:59:59 ": 86399, "0:00": 0, "10:00:00\n": 36000}
UNREADABLE = ["24:00:00", "10:61:00", "10:10:61", "", "HH:MM", "9h", "1:2:3", "123:00", "9:00:", "10:00:00:00", None]


def test_clock_texts(spark):
    texts = spark.createDataFrame([(t,) for t in [*READABLE, *UNREADABLE]], "clock STRING")
    got = {r.clock: r.seconds for r in texts.select("clock", clock_seconds(F.col("clock")).alias("seconds")).collect()}
    assert got == READABLE | dict.fromkeys(UNREADABLE)


def test_requests_are_judged_by_compiled_code(spark, sf0001):
    """Java interprets methods of over 8,000 bytecodes for ever, which is many times slower."""
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        tables = load_tables(spark, sf0001)
        events = replay._request_events(tables, replay._requests(tables))
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", events._jdf.queryExecution().explainString(mode))
    finally:
        spark.conf.set(adaptive, before)
    assert sizes and max(map(int, sizes)) <= 8000
