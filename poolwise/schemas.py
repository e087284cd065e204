"""One fixed schema per relation, with column order as published."""

from __future__ import annotations

from pyspark.sql import types as T

HOURS = T.DecimalType(10, 4)
SUM_HOURS = T.DecimalType(20, 4)
MONEY = T.DecimalType(14, 2)
SUM_MONEY = T.DecimalType(20, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHIFTS = _struct(
    ("shift_date", T.DateType()),
    ("venue_id", T.LongType()),
    ("employee_name", T.StringType()),
    ("clock_in", T.TimestampNTZType()),
    ("clock_out", T.TimestampNTZType()),
    ("hours_worked", HOURS),
    ("is_mid_shift_clockout", T.BooleanType()),
    ("loaded_at", T.TimestampNTZType()),
)

TAKINGS = _struct(
    ("shift_date", T.DateType()),
    ("venue_id", T.LongType()),
    ("gross_sales", MONEY),
    ("cash_tips", MONEY),
    ("credit_tips", MONEY),
    ("loaded_at", T.TimestampNTZType()),
)

AUDIT_LOG = _struct(
    ("audit_id", T.StringType()),
    ("venue_id", T.LongType()),
    ("employee_name", T.StringType()),
    ("shift_date", T.DateType()),
    ("snapshot_timestamp", T.TimestampNTZType()),
    ("clock_in", T.TimestampNTZType()),
    ("clock_out", T.TimestampNTZType()),
    ("hours_at_snapshot", HOURS),
    ("event_type", T.StringType()),
    ("loaded_at", T.TimestampNTZType()),
)

SHIFT_LINES = _struct(
    ("file_name", T.StringType()),
    ("venue_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("shift_date", T.StringType()),
    ("employee_name", T.StringType()),
    ("clock_in", T.StringType()),
    ("clock_out", T.StringType()),
    ("hours_worked", T.StringType()),
    ("is_mid_shift_clockout", T.StringType()),
)

TIP_LINES = _struct(
    ("file_name", T.StringType()),
    ("venue_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("shift_date", T.StringType()),
    ("gross_sales", T.StringType()),
    ("cash_tips", T.StringType()),
    ("credit_tips", T.StringType()),
)

ROSTER = _struct(
    ("venue_id", T.LongType()),
    ("employee_name", T.StringType()),
    ("role", T.StringType()),
    ("is_active", T.StringType()),
)

PAY_PERIODS = _struct(
    ("venue_id", T.LongType()),
    ("period_start", T.DateType()),
    ("period_end", T.DateType()),
)

ROLE_WEIGHTS = _struct(
    ("venue_id", T.LongType()),
    ("role", T.StringType()),
    ("weight", T.DecimalType(5, 2)),
    ("valid_from", T.DateType()),
)

EMPLOYEES = _struct(
    ("venue_id", T.LongType()),
    ("employee_name", T.StringType()),
    ("role", T.StringType()),
    ("is_active", T.BooleanType()),
)

SHEET_GRID = _struct(
    ("venue_id", T.LongType()),
    ("sheet_id", T.StringType()),
    ("tab", T.StringType()),
    ("row_no", T.IntegerType()),
    ("cells", T.ArrayType(T.StringType(), True)),
)

PAYOUT_COLUMNS = (
    "shift_date", "venue_id", "employee_name", "hours_worked", "shift_count",
    "total_hours_all_staff", "hours_share_pct", "gross_sales", "auto_gratuity_amount",
    "cash_tips", "credit_tips", "total_tip_pool", "auto_gratuity_share", "cash_share",
    "credit_share", "total_payout",
)

PAYOUTS = _struct(
    ("shift_date", T.DateType()),
    ("venue_id", T.LongType()),
    ("employee_name", T.StringType()),
    ("hours_worked", SUM_HOURS),
    ("shift_count", T.LongType()),
    ("total_hours_all_staff", SUM_HOURS),
    ("hours_share_pct", T.DoubleType()),
    ("gross_sales", MONEY),
    ("auto_gratuity_amount", MONEY),
    ("cash_tips", MONEY),
    ("credit_tips", MONEY),
    ("total_tip_pool", MONEY),
    ("auto_gratuity_share", MONEY),
    ("cash_share", MONEY),
    ("credit_share", MONEY),
    ("total_payout", MONEY),
)

# Every payout that an employee-day ever had, and the dates on which it was the known one.
PAYOUT_HISTORY = _struct(
    ("venue_id", T.LongType()),
    ("shift_date", T.DateType()),
    ("employee_name", T.StringType()),
    ("version", T.LongType()),
    ("known_from", T.DateType()),
    ("known_to", T.DateType()),
    ("total_payout", T.DecimalType(20, 2)),
    ("change", T.DecimalType(20, 2)),
)

# Results of the data checks for one business date, and the state of the raw rows that they looked at.
CHECK_HISTORY = _struct(
    ("check", T.StringType()),
    ("relation", T.StringType()),
    ("columns", T.StringType()),
    ("shift_date", T.DateType()),
    ("rows_checked", T.LongType()),
    ("failures", T.LongType()),
    ("failing_venues", T.LongType()),
    ("state", T.StringType()),
)

# The raw relations every job reads, by table name.
RAW_TABLES = {
    "shift_entries": SHIFTS,
    "daily_takings": TAKINGS,
    "clockout_log": AUDIT_LOG,
    "shift_csv": SHIFT_LINES,
    "tip_csv": TIP_LINES,
    "staff_roster": ROSTER,
    "sheet_grid": SHEET_GRID,
    "pay_periods": PAY_PERIODS,
    "role_weights": ROLE_WEIGHTS,
}
