"""Aggregates of the large tables keep all shuffle partitions, so that a task's memory does not grow with the table."""

import pytest

from roomsafe.operators import analytics, approx
from roomsafe.sources import load_tables


@pytest.fixture
def partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_corrections_use_all_partitions(spark, sf0001, partitions):
    assert analytics.temperature_corrections(load_tables(spark, sf0001)).rdd.getNumPartitions() == partitions


def test_quantiles_use_all_partitions(spark, sf0001, partitions):
    assert approx.approx_temperature_quantiles(load_tables(spark, sf0001)).rdd.getNumPartitions() == partitions
