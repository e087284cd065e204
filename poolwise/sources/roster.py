"""Conform venue roster lines into typed employee rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolwise.functions.text import active_word, strip_unicode

DEFAULT_ROLE = "server"


def _roster_fields(roster: DataFrame) -> DataFrame:
    active = F.when(F.col("is_active").isNull(), F.lit(True)).otherwise(active_word("is_active"))
    return roster.select(
        "venue_id",
        "employee_name",
        F.coalesce(F.col("role"), F.lit(DEFAULT_ROLE)).alias("role"),
        active.alias("is_active"),
    )


def read_roster_lines(roster: DataFrame) -> DataFrame:
    """Every roster line as a typed employee row, with the fields that it fails in `bad_fields`."""
    required = ("employee_name", "is_active")
    bad = F.array_compact(F.array(*(F.when(F.col(name).isNull(), F.lit(name)) for name in required)))
    return _roster_fields(roster).withColumn("bad_fields", bad)


def conform_roster(roster: DataFrame) -> DataFrame:
    """One typed row per accepted roster line; repeats kept.

    The name is kept as written. A NULL role (no role column) is 'server' and a
    NULL activity (no such column) is true; other activity text must be an
    activity word, or the line is rejected, as is a line without a name.
    """
    return _roster_fields(roster).where(
        F.col("employee_name").isNotNull() & F.col("is_active").isNotNull()
    )


def roster_entries(roster: DataFrame) -> DataFrame:
    """Conformed roster rows keyed by the stripped name, for matching with shifts."""
    return conform_roster(roster).withColumn("employee_name", strip_unicode("employee_name"))
