import datetime as dt

from pyspark.sql import functions as F

from roomsafe.operators.daily_audit import findings_by_day, refresh_findings, stored_findings
from roomsafe.sources import load_tables


def rows(found):
    return sorted(map(tuple, found.collect()))


def test_a_changed_day_is_checked_alone(spark, odd, tmp_path):
    tables, store = load_tables(spark, odd), str(tmp_path / "findings")
    refresh_findings(tables, store)
    cleared, doubled = dt.date(2024, 3, 14), dt.date(2024, 3, 15)
    after = {}
    for name in ("room_bookings", "attendance"):
        kept = getattr(tables, name).filter(F.col("date") != F.lit(cleared))
        after[name] = kept.unionByName(kept.filter(F.col("date") == F.lit(doubled)))
    declarations = tables.health_declarations.filter(F.col("date") != F.lit(cleared))
    changed = tables.replace(health_declarations=declarations, **after)
    refresh_findings(changed, store, spark.createDataFrame([(cleared,), (doubled,)], "date date"))
    got = rows(stored_findings(spark, store))
    assert got == rows(findings_by_day(changed)) != rows(findings_by_day(tables))
    assert not any(day == cleared and "capacity" not in rule for day, _, rule, _ in got)
