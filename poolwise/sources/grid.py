"""Spreadsheet exports: bind cells to header names, conform rows, quarantine the rest.

A grid table has one row per exported sheet row: `venue_id`, `sheet_id`, `tab`,
`row_no` (0 is the header) and `cells`, the row's texts from column A. Headers
are one row per tab, so the join of data rows to their header is planned as a
broadcast once adaptive execution has measured the header side; beyond the
broadcast limit it falls back to a sort-merge join whose skewed sheets are
split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolwise.functions.parse import read_date, read_decimal, fence, with_clock
from poolwise.functions.text import FLAG_TRUE_WORDS, strip_unicode

MAX_COLUMNS = 26
SHIFTS_TAB = "Shifts"
TIPS_TAB = "DailyTips"
# Header names a tab must carry.
REQUIRED_FIELDS = {
    SHIFTS_TAB: ("shift_date", "employee_name", "clock_in"),
    TIPS_TAB: ("shift_date", "gross_sales"),
}
TAB_KEYS = ("sheet_id", "tab")


def headers(grid: DataFrame) -> DataFrame:
    """One row per sheet tab: the stripped names of its first 26 header cells and
    `positions`, a map from each distinct name to the 1-based position of its last
    occurrence (the last duplicate wins)."""
    names = F.transform(F.slice("cells", 1, MAX_COLUMNS), lambda c: F.coalesce(strip_unicode(c), F.lit("")))
    head = grid.where(F.col("row_no") == 0).select(
        *TAB_KEYS, F.col("venue_id").alias("header_venue_id"), names.alias("names"), F.size("cells").alias("header_cells")
    )
    def last_position(n: Column) -> Column:
        return F.size("names") - F.array_position(F.reverse("names"), n) + 1

    fields = F.transform(
        F.array_distinct("names"), lambda n: F.struct(n.alias("field"), last_position(n).cast("int").alias("pos"))
    )
    return head.withColumn("fields", fields).withColumn("positions", F.map_from_entries("fields"))


def _data_rows(grid: DataFrame, tab: str | None = None) -> DataFrame:
    rows = grid.where(F.col("row_no") > 0)
    if tab is not None:
        rows = rows.where(F.col("tab") == tab)
    # Rows of a tab without a header row stay; they have no fields, so they are refused.
    return rows.join(headers(grid).drop("header_venue_id"), list(TAB_KEYS), "left")


def _cell(pos: Column) -> Column:
    """Cell at a 1-based position, '' when the row is too short."""
    return F.coalesce(F.get("cells", (pos - 1).cast("int")), F.lit(""))


def field_value(name: str) -> Column:
    """Text of header field `name` in a data row joined with its header; NULL when
    the header has no such field, '' when the row is too short."""
    pos = F.try_element_at("positions", F.lit(name))
    return F.when(pos.isNotNull(), _cell(pos))


def grid_records(grid: DataFrame) -> DataFrame:
    """One row per data row and distinct header name, with the cell text bound to it.

    Values are bound inside each row first, so the explode emits small
    (field, value) pairs instead of repeating the row's whole cell array.
    """
    bound = F.transform(
        "fields", lambda f: F.struct(f["field"].alias("field"), F.coalesce(F.get("cells", f["pos"] - 1), F.lit("")).alias("value"))
    )
    return _data_rows(grid).select(
        "venue_id", *TAB_KEYS, "row_no", F.explode(bound).alias("f")
    ).select("venue_id", *TAB_KEYS, "row_no", "f.field", "f.value")


def _bad_fields(*checks: tuple[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))


def _field_texts(rows: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The bound text of each field (`_v_`, NULL when absent) and its stripped form (`_t_`)."""
    bound = rows.select("venue_id", *TAB_KEYS, "row_no", *[field_value(n).alias(f"_v_{n}") for n in names])
    return bound.select("*", *[strip_unicode(f"_v_{n}").alias(f"_t_{n}") for n in names])


def _blank(name: str) -> Column:
    v = F.col(f"_v_{name}")
    return v.isNull() | (v == "")


SHIFT_FIELDS = ("shift_date", "employee_name", "clock_in", "clock_out", "hours_worked", "is_mid_shift_clockout")


def read_shift_rows(grid: DataFrame) -> DataFrame:
    """Every Shifts-tab data row as a typed shift row, with the fields that it fails in `bad_fields`."""
    texts = _field_texts(_data_rows(grid, SHIFTS_TAB), SHIFT_FIELDS)
    texts = with_clock(with_clock(texts, "_t_clock_in", "clock_in"), "_t_clock_out", "_read_clock_out")
    typed = texts.select(
        "venue_id", *TAB_KEYS, "row_no",
        read_date("_t_shift_date").alias("shift_date"),
        F.col("_t_employee_name").alias("employee_name"),
        "clock_in",
        F.when(~_blank("clock_out"), F.col("_read_clock_out")).alias("clock_out"),
        F.when(~_blank("hours_worked"), read_decimal("_t_hours_worked", 10, 4)).alias("hours_worked"),
        F.coalesce(F.lower("_t_is_mid_shift_clockout").isin(*FLAG_TRUE_WORDS), F.lit(False)).alias("is_mid_shift_clockout"),
        _blank("clock_out").alias("_out_blank"),
        _blank("hours_worked").alias("_hours_blank"),
    )
    bad = _bad_fields(
        ("shift_date", F.col("shift_date").isNull()),
        ("employee_name", F.col("employee_name").isNull()),
        ("clock_in", F.col("clock_in").isNull()),
        ("clock_out", ~F.col("_out_blank") & F.col("clock_out").isNull()),
        ("hours_worked", ~F.col("_hours_blank") & F.col("hours_worked").isNull()),
    )
    return fence(typed.withColumn("bad_fields", bad), "venue_id", *TAB_KEYS, "row_no")


TIP_FIELDS = ("shift_date", "gross_sales", "cash_tips", "credit_tips")


def read_tip_rows(grid: DataFrame) -> DataFrame:
    """Every DailyTips-tab data row as a typed takings row, with the fields that it fails in `bad_fields`."""
    typed = _field_texts(_data_rows(grid, TIPS_TAB), TIP_FIELDS).select(
        "venue_id", *TAB_KEYS, "row_no",
        read_date("_t_shift_date").alias("shift_date"),
        read_decimal("_t_gross_sales", 14, 2).alias("gross_sales"),
        *[c for tip in ("cash_tips", "credit_tips") for c in (
            _blank(tip).alias(f"_blank_{tip}"), read_decimal(f"_t_{tip}", 14, 2).alias(f"_value_{tip}"))],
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
        "venue_id", *TAB_KEYS, "row_no", "shift_date", "gross_sales",
        amount("cash_tips").alias("cash_tips"),
        amount("credit_tips").alias("credit_tips"),
        bad.alias("bad_fields"),
    ), "venue_id", *TAB_KEYS, "row_no")


GRID_SHIFT_COLUMNS = (
    "venue_id", "sheet_id", "row_no", "shift_date", "employee_name", "clock_in",
    "clock_out", "hours_worked", "is_mid_shift_clockout",
)
GRID_TIP_COLUMNS = ("venue_id", "sheet_id", "row_no", "shift_date", "gross_sales", "cash_tips", "credit_tips")


def grid_shifts(grid: DataFrame) -> DataFrame:
    """Typed shift rows of every conforming Shifts-tab data row."""
    return read_shift_rows(grid).where(F.size("bad_fields") == 0).select(*GRID_SHIFT_COLUMNS)


def grid_tips(grid: DataFrame) -> DataFrame:
    """Typed takings rows of every conforming DailyTips-tab data row."""
    return read_tip_rows(grid).where(F.size("bad_fields") == 0).select(*GRID_TIP_COLUMNS)


def rejected_grid_rows(grid: DataFrame) -> DataFrame:
    """Data rows of either tab refused by `grid_shifts` or `grid_tips`, with failing fields."""
    cols = ["venue_id", *TAB_KEYS, "row_no", "bad_fields"]
    shifts = read_shift_rows(grid).where(F.size("bad_fields") > 0).select(*cols)
    tips = read_tip_rows(grid).where(F.size("bad_fields") > 0).select(*cols)
    return shifts.unionByName(tips)


def grid_header_check(grid: DataFrame) -> DataFrame:
    """Header problems per tab: required names missing, names repeated, cells past column Z."""
    head = headers(grid)
    required = F.when(F.col("tab") == SHIFTS_TAB, F.array(*[F.lit(n) for n in REQUIRED_FIELDS[SHIFTS_TAB]])).when(
        F.col("tab") == TIPS_TAB, F.array(*[F.lit(n) for n in REQUIRED_FIELDS[TIPS_TAB]])
    ).otherwise(F.array().cast("array<string>"))
    missing = F.filter(required, lambda r: ~F.array_contains("names", r))
    repeated = F.array_sort(
        F.array_distinct(F.filter("names", lambda n: F.size(F.filter("names", lambda m: m == n)) > 1))
    )
    cut = F.greatest(F.col("header_cells") - MAX_COLUMNS, F.lit(0)).cast("int")
    checked = head.select(
        F.col("header_venue_id").alias("venue_id"), *TAB_KEYS,
        missing.alias("missing"), repeated.alias("repeated"), cut.alias("cut_cells"),
    )
    return checked.where((F.size("missing") > 0) | (F.size("repeated") > 0) | (F.col("cut_cells") > 0))
