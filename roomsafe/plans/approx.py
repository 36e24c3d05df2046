"""Standard runs of the sketch-based aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsafe.operators import approx
from roomsafe.sources import load_tables


def approx_distinct_attendees_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_attendees_monthly(load_tables(spark, folder))


def approx_daily_declarers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_declarers(load_tables(spark, folder))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_temperature_quantiles(load_tables(spark, folder))


def approx_heavy_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_rooms(load_tables(spark, folder))
