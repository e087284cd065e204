"""Conform shift and tip export lines into typed rows, with a quarantine of refused lines.

An export line table has one row per data line of an export file: `file_name`,
`venue_id`, `line_no` and the file's fields as raw text (see `read_export_files`
for building one from CSV files). Conforming is a chain of projections (strip
each field once, read it once) ending in a one-row generator, so it runs in the
scan's stages without a shuffle, and the split into accepted and refused lines
filters parsed values instead of re-parsing them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolwise.functions.parse import read_date, read_decimal, read_nan, fence, with_clock
from poolwise.functions.text import FLAG_TRUE_WORDS, strip_unicode
from poolwise.schemas import ROSTER, SHIFT_LINES, TIP_LINES

LINE_KEYS = ("file_name", "line_no", "venue_id")


def _bad_fields(*checks: tuple[str, Column]) -> Column:
    """Array of the names whose check failed, in the given order."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))


def _stripped(lines: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return lines.select(*LINE_KEYS, *[strip_unicode(n).alias(f"_t_{n}") for n in names])


SHIFT_TEXT = ("shift_date", "employee_name", "clock_in", "clock_out", "hours_worked", "is_mid_shift_clockout")


def read_shift_lines(lines: DataFrame) -> DataFrame:
    """Every line as a typed shift row, with the required fields that it fails in `bad_fields`."""
    texts = with_clock(with_clock(_stripped(lines, SHIFT_TEXT), "_t_clock_in", "clock_in"), "_t_clock_out", "clock_out")
    typed = texts.select(
        *LINE_KEYS,
        read_date("_t_shift_date").alias("shift_date"),
        F.col("_t_employee_name").alias("employee_name"),
        "clock_in",
        "clock_out",
        read_decimal("_t_hours_worked", 10, 4).alias("hours_worked"),
        F.coalesce(F.lower("_t_is_mid_shift_clockout").isin(*FLAG_TRUE_WORDS), F.lit(False)).alias("is_mid_shift_clockout"),
    )
    bad = _bad_fields(
        ("shift_date", F.col("shift_date").isNull()),
        ("employee_name", F.col("employee_name").isNull()),
        ("clock_in", F.col("clock_in").isNull()),
    )
    return fence(typed.withColumn("bad_fields", bad), *LINE_KEYS)


SHIFT_OUTPUT = (
    "file_name", "line_no", "venue_id", "shift_date", "employee_name", "clock_in",
    "clock_out", "hours_worked", "is_mid_shift_clockout",
)


def conform_shift_lines(lines: DataFrame) -> DataFrame:
    """Typed shift rows of every conforming line; repeats kept.

    A line conforms when its date and clock-in read and its name is present. An
    unreadable clock-out or hours become NULL, and the flag is lenient.
    """
    return read_shift_lines(lines).where(F.size("bad_fields") == 0).select(*SHIFT_OUTPUT)


def rejected_shift_lines(lines: DataFrame) -> DataFrame:
    """Lines refused by `conform_shift_lines`, with the failing required fields."""
    return read_shift_lines(lines).where(F.size("bad_fields") > 0).select(*LINE_KEYS, "bad_fields")


TIP_TEXT = ("shift_date", "gross_sales", "cash_tips", "credit_tips")


def read_tip_lines(lines: DataFrame) -> DataFrame:
    """Every line as a typed takings row, with the fields that it fails in `bad_fields`."""
    typed = _stripped(lines, TIP_TEXT).select(
        *LINE_KEYS,
        read_date("_t_shift_date").alias("shift_date"),
        read_decimal("_t_gross_sales", 14, 2).alias("gross_sales"),
        *[
            c
            for tip in ("cash_tips", "credit_tips")
            for c in (
                (F.col(f"_t_{tip}").isNull() | read_nan(f"_t_{tip}")).alias(f"_blank_{tip}"),
                read_decimal(f"_t_{tip}", 14, 2).alias(f"_value_{tip}"),
            )
        ],
    )

    def amount(tip: str) -> Column:
        return F.when(F.col(f"_blank_{tip}"), F.lit(0).cast("decimal(14,2)")).otherwise(F.col(f"_value_{tip}"))

    def failed(tip: str) -> Column:
        return ~F.col(f"_blank_{tip}") & F.col(f"_value_{tip}").isNull()

    bad = _bad_fields(
        ("shift_date", F.col("shift_date").isNull()),
        ("gross_sales", F.col("gross_sales").isNull()),
        ("cash_tips", failed("cash_tips")),
        ("credit_tips", failed("credit_tips")),
    )
    return fence(typed.select(
        *LINE_KEYS, "shift_date", "gross_sales",
        amount("cash_tips").alias("cash_tips"),
        amount("credit_tips").alias("credit_tips"),
        bad.alias("bad_fields"),
    ), *LINE_KEYS)


TIP_OUTPUT = ("file_name", "line_no", "venue_id", "shift_date", "gross_sales", "cash_tips", "credit_tips")


def conform_tip_lines(lines: DataFrame) -> DataFrame:
    """Typed takings rows of every conforming tips line; NULL and NaN tips become 0."""
    return read_tip_lines(lines).where(F.size("bad_fields") == 0).select(*TIP_OUTPUT)


def rejected_tip_lines(lines: DataFrame) -> DataFrame:
    """Tips lines refused by `conform_tip_lines`, with the failing fields."""
    return read_tip_lines(lines).where(F.size("bad_fields") > 0).select(*LINE_KEYS, "bad_fields")


def stated_dates(shift_lines: DataFrame, tip_lines: DataFrame) -> DataFrame:
    """The business date of every line, NULL where the line does not conform; only the required fields are read."""
    texts = with_clock(_stripped(shift_lines, ("shift_date", "employee_name", "clock_in")), "_t_clock_in", "clock_in")
    conforms = F.col("_t_employee_name").isNotNull() & F.col("clock_in").isNotNull()
    shifts = texts.select(F.when(conforms, read_date("_t_shift_date")).alias("shift_date"))
    return shifts.unionByName(conform_tip_lines(tip_lines).select("shift_date"))


def for_dates(conformed: DataFrame, dates: list[dt.date] | tuple[dt.date, ...]) -> DataFrame:
    """Rows whose stated business date is one of `dates`; file names do not matter."""
    return conformed.where(F.col("shift_date").isin(list(dates)))


def export_venues(*line_tables: DataFrame) -> DataFrame:
    """Distinct venues having any line in the given export line tables."""
    venues = None
    for lines in line_tables:
        v = lines.select("venue_id")
        venues = v if venues is None else venues.unionByName(v)
    return venues.distinct()


FILE_SCHEMAS = {"shifts": SHIFT_LINES, "tips": TIP_LINES, "roster": ROSTER}


def _widest_header(spark: SparkSession, paths: list[str] | str, fields: list[str]) -> int:
    """At least as many columns as any header has: the most commas in a line that names one of the fields."""
    lines = spark.read.text(paths).where(F.col("value").rlike("|".join(fields)))
    commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
    return 1 + (lines.agg(F.max(commas)).first()[0] or 0)


def read_export_files(spark: SparkSession, paths: list[str] | str, kind: str = "shifts") -> DataFrame:
    """The records of CSV files laid out as `venue=<id>/<name>.csv`: a line table, or roster rows.

    Files may have any number of columns in any order. Fields are bound by each file's own header; columns a file
    lacks and empty cells are NULL. Quoted cells may hold commas, quotes and line breaks. Files are streamed record by
    record, and `line_no` counts records from 1 for the header. The venue comes from the path.
    """
    schema = FILE_SCHEMAS[kind]
    fields = [f.name for f in schema.fields if f.name not in LINE_KEYS]
    columns = [f"c{i}" for i in range(_widest_header(spark, paths, fields))]
    reader = spark.read.schema(", ".join(f"{name} string" for name in columns))
    records = reader.csv(paths, header=False, multiLine=True, escape='"').select(
        F.input_file_name().alias("path"), F.monotonically_increasing_id().alias("record"), F.array(*columns).alias("cells")
    )
    header = records.groupBy("path").agg(
        F.min("record").alias("first"), F.transform(F.min_by("cells", "record"), lambda n: F.trim(n)).alias("names")
    )
    keys = {
        "file_name": F.regexp_extract("path", r"([^/]+/[^/]+)$", 1),
        "venue_id": F.regexp_extract("path", r"venue=([0-9]+)", 1).cast("long"),
        "line_no": (F.col("record") - F.col("first") + 1).cast("int"),
    }

    def cell(name: str) -> Column:
        position = F.array_position("names", F.lit(name))
        return F.when(position > 0, F.nullif(F.get("cells", (position - 1).cast("int")), F.lit("")))

    body = records.join(header, "path").where(F.col("record") > F.col("first"))
    return body.select(*(keys.get(name, cell(name)).alias(name) for name in schema.fieldNames()))
