"""Runs of jobs that change tables: the changed tables are saved, the report is returned."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roomsafe.session import fresh_root
from roomsafe.sources import Tables, load_tables, save_changes


def run_and_save(
    spark: SparkSession, folder: str, label: str, job: Callable[[Tables], tuple[DataFrame, Tables]], out: str | None = None
) -> DataFrame:
    """Run ``job`` on the tables of ``folder``, save what it changed in ``out`` and return its report.

    ``out`` must not exist yet; without it, the tables go to a new folder
    under the shared checkpoint folder whose name starts with ``label``.
    :func:`roomsafe.sources.load_changes` reads them back.
    """
    before = load_tables(spark, folder)
    report, after = job(before)
    save_changes(before, after, out or fresh_root(spark, label))
    return report
