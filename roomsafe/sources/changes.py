"""Saved results of jobs that change tables.

A run folder holds the tables that a job changed.  Small tables are saved
whole.  Of bookings and attendance only the dates with changed rows are
saved, with a list of these dates, so that one day's requests don't rewrite
years of facts.  :func:`load_changes` puts the saved parts and the unchanged
rest together again.
"""

from __future__ import annotations

import dataclasses

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsafe.sources.tables import SCHEMAS, Tables

# The large tables, saved by date.
DATED = ("room_bookings", "attendance")


def changed_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates whose rows differ, repeated rows counted.

    Each date's rows are reduced to a count and two hash totals where they
    are read, so no row is shuffled.
    """

    def totals(df: DataFrame) -> DataFrame:
        cols = sorted(df.columns)
        return df.groupBy("date").agg(F.count("*").alias("n"), F.sum(F.hash(*cols).cast("bigint")).alias("s"), F.bit_xor(F.xxhash64(*cols)).alias("x"))

    both = totals(before).unionByName(totals(after))
    return both.groupBy("date", "n", "s", "x").count().filter("count = 1").select(F.col("date").alias("changed_date")).distinct()


def _on_dates(df: DataFrame, dates: DataFrame, how: str) -> DataFrame:
    return df.join(dates, F.col("date").eqNullSafe(F.col("changed_date")), how)


def save_changes(before: Tables, after: Tables, folder: str) -> None:
    """Write the tables of ``after`` that are not those of ``before`` into the new folder ``folder``."""
    spark = before.employees.sparkSession
    for field in dataclasses.fields(Tables):
        name, df = field.name, getattr(after, field.name)
        if df is getattr(before, name):
            continue
        target = f"{folder}/{name}.parquet"
        if name in DATED:
            listed = f"{folder}/{name}_dates.parquet"
            changed_dates(getattr(before, name), df).coalesce(1).write.parquet(listed)
            rows = _on_dates(df, spark.read.schema("changed_date DATE").parquet(listed), "left_semi")
            # Rows of a date lie together, so that readers of few dates skip most files; a crowded date gets several.
            rows.hint("rebalance", "date").sortWithinPartitions("date").write.parquet(target)
        else:
            df.write.parquet(target)


def _saved(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None if the job did not change it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_changes(tables: Tables, folder: str) -> Tables:
    """``tables`` with the changes saved in ``folder``; they must be the tables that the job was given."""
    spark = tables.employees.sparkSession
    saved = {}
    for name, schema in SCHEMAS.items():
        rows = _saved(spark, f"{folder}/{name}.parquet", schema)
        if rows is None:
            continue
        if name in DATED:
            dates = spark.read.schema("changed_date DATE").parquet(f"{folder}/{name}_dates.parquet")
            rows = _on_dates(getattr(tables, name), dates, "left_anti").unionByName(rows)
        saved[name] = rows
    return tables.replace(**saved)
