"""The health table: valid declarations and the current value per person and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Valid body temperature range in degrees Celsius, both ends included.
TEMP_MIN = 34
TEMP_MAX = 43
# A fever is a temperature strictly above this value.
FEVER_ABOVE = 37.5


def temp_in_range(temp: Column) -> Column:
    """True for a non-NULL temperature inside the valid range."""
    return temp.isNotNull() & temp.between(F.lit(TEMP_MIN), F.lit(TEMP_MAX))


def is_fever(temp: Column) -> Column:
    return temp > F.lit(FEVER_ABOVE).cast("decimal(9,6)")


def valid_declarations(health_declarations: DataFrame, employees: DataFrame) -> DataFrame:
    """Declarations with a temperature in range from a known employee.

    Exact repeats (same ``request_id``) are kept; callers that count them
    deduplicate on ``request_id``.
    """
    known = employees.select("eid")
    return health_declarations.filter(temp_in_range(F.col("temp"))).join(known, "eid", "left_semi")


def health_rows(health_declarations: DataFrame, employees: DataFrame) -> DataFrame:
    """Current health table: one row per (eid, date), the highest request id winning.

    A map-side partial aggregate keeps the shuffle to one row per key and
    partition; keys are person-days, so no single key can be hot.
    """
    return (
        valid_declarations(health_declarations, employees)
        .groupBy("eid", "date")
        .agg(
            F.max_by("temp", "request_id").alias("temp"),
            F.max("request_id").alias("request_id"),
        )
        .withColumn("fever", is_fever(F.col("temp")))
        .select("eid", "date", "temp", "fever", "request_id")
    )


def fever_declarations(health_declarations: DataFrame, employees: DataFrame) -> DataFrame:
    """Every distinct valid fever declaration, corrected ones included."""
    return (
        valid_declarations(health_declarations, employees)
        .filter(is_fever(F.col("temp")))
        .dropDuplicates(["request_id"])
    )


# The current health table in SQL, as a CTE body over health_declarations and employees.
HEALTH_ROWS_SQL = """
SELECT eid, date, arg_max(temp, request_id) AS temp, max(request_id) AS request_id,
       arg_max(temp, request_id) > 37.5 AS fever
FROM health_declarations
WHERE temp BETWEEN 34 AND 43 AND eid IN (SELECT eid FROM employees)
GROUP BY eid, date
"""
