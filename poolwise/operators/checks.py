"""Data checks on the staged relations and the payout mart.

Each check is an aggregate that returns failing rows or failure counts; a check
passes when it returns nothing (or a count of 0). The suite is one DataFrame,
a union of one-row aggregates, so Spark plans it as one job and reuses the
shared subplans (the mart's shuffles) through exchange reuse.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Not-null checks: relation and its columns, in the published order.
NOT_NULL_CHECKS = (
    ("staged_shifts", ("shift_date", "employee_name", "clock_in")),
    ("staged_tips", ("shift_date", "gross_sales")),
    ("staged_audit_log", ("audit_id",)),
    ("employee_payouts", ("shift_date", "employee_name", "hours_worked", "hours_share_pct", "total_payout")),
)
UNIQUE_CHECKS = (
    ("staged_tips", ("venue_id", "shift_date")),
    ("staged_audit_log", ("audit_id",)),
)
GRAIN_KEYS = ("venue_id", "shift_date", "employee_name")
DEFAULT_TOLERANCE = Decimal("0.02")


class DataCheckFailed(RuntimeError):
    """Raised by a run when any data check reports failures."""


def _not_null_counts(relation: DataFrame, name: str, columns: tuple[str, ...]) -> DataFrame:
    counts = relation.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(name).alias("relation"),
        F.expr(f"stack({len(columns)}, {stacked}) as (column_name, failures)"),
    )


def check_not_null(relations: dict[str, DataFrame]) -> DataFrame:
    """Eleven not-null checks, one row each: relation, column and its NULL row count."""
    out = None
    for name, columns in NOT_NULL_CHECKS:
        part = _not_null_counts(relations[name], name, columns)
        out = part if out is None else out.unionByName(part)
    return out


def _unique_key(columns: tuple[str, ...]) -> F.Column:
    if len(columns) == 1:
        return F.col(columns[0]).cast("string")
    rendered = [F.date_format(c, "yyyy-MM-dd") if c == "shift_date" else F.col(c).cast("string") for c in columns]
    # concat (not concat_ws) so that a NULL part makes the whole key NULL, and it is ignored.
    parts = [rendered[0]]
    for r in rendered[1:]:
        parts += [F.lit("|"), r]
    return F.concat(*parts)


def duplicated_values(relation: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Non-NULL key values occurring on more than one row, with their row counts."""
    key = _unique_key(columns)
    return (
        relation.select(key.alias("key_value"))
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(relations: dict[str, DataFrame]) -> DataFrame:
    """Duplicated values of the takings key (venue and date) and of the audit id."""
    out = None
    for name, columns in UNIQUE_CHECKS:
        part = duplicated_values(relations[name], columns).select(F.lit(name).alias("relation"), "key_value", "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


def check_grain(payouts: DataFrame) -> DataFrame:
    """Venue, date and employee combinations occurring more than once in the mart."""
    return payouts.groupBy(*GRAIN_KEYS).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_reconciliation(pools: DataFrame, payouts: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Pool rows whose day's summed payouts miss the pool by more than the tolerance.

    Every pool row pairs with every payout row of its venue-day; grouped by the
    pool total, the pairs sum to (pool rows with that total) x (the day's payouts).
    That product is computed from two aggregates instead of materialising the
    pairs, whose number grows with the square of repeated takings rows.
    """
    pool_groups = pools.groupBy("venue_id", "shift_date", "total_tip_pool").agg(F.count(F.lit(1)).alias("pool_rows"))
    day_paid = payouts.groupBy("venue_id", "shift_date").agg(F.sum("total_payout").alias("day_paid"))
    summed = (F.col("pool_rows") * F.col("day_paid")).cast("decimal(14,2)")
    out = pool_groups.join(day_paid, ["venue_id", "shift_date"], "inner").select(
        "venue_id", "shift_date", "total_tip_pool", summed.alias("summed_payouts"),
        F.abs(F.col("total_tip_pool") - summed).cast("decimal(14,2)").alias("payout_diff"),
    )
    return out.where(F.col("payout_diff") > F.lit(tolerance))


def _profile(relation: DataFrame, null_columns: tuple[str, ...], key: list[F.Column] | None = None,
             ignore_null_key: bool = True) -> DataFrame:
    """One row: the NULL count of each column and, with a key, how many key values repeat.

    With a key the relation is grouped once by it (partial aggregation before the
    shuffle), and the same pass counts the NULLs, so a relation is read once for
    all of its checks.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in null_columns]
    if key is None:
        return relation.agg(*nulls)
    grouped = relation.groupBy(*[k.alias(f"_k{i}") for i, k in enumerate(key)]).agg(F.count(F.lit(1)).alias("_rows"), *nulls)
    repeated = F.col("_rows") > 1
    if ignore_null_key:
        for i in range(len(key)):
            repeated = repeated & F.col(f"_k{i}").isNotNull()
    return grouped.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in null_columns],
        F.count_if(repeated).alias("_repeated"),
    )


def _rows(profile: DataFrame, rows: list[tuple[str, str, str, str]]) -> DataFrame:
    """Stack (check, relation, columns, profile column) into check rows."""
    items = ", ".join(f"'{c}', '{r}', '{cols}', CAST(`{src}` AS BIGINT)" for c, r, cols, src in rows)
    return profile.select(F.expr(f"stack({len(rows)}, {items}) as (check, relation, columns, failures)"))


def check_suite(relations: dict[str, DataFrame], pools: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """All fifteen checks, one row each: check, relation, checked columns and failures.

    Each relation is profiled in one pass: its NULL counts and its repeated keys
    (unique values of the takings key and the audit id, the mart's grain) come from
    the same grouped aggregate. Reconciliation joins day totals of pools and payouts.
    """
    not_null = dict(NOT_NULL_CHECKS)
    shifts = _profile(relations["staged_shifts"], not_null["staged_shifts"])
    tips = _profile(relations["staged_tips"], not_null["staged_tips"], [_unique_key(UNIQUE_CHECKS[0][1])])
    log = _profile(relations["staged_audit_log"], not_null["staged_audit_log"], [F.col("audit_id")])
    payouts = relations["employee_payouts"]
    mart = _profile(payouts, not_null["employee_payouts"], [F.col(k) for k in GRAIN_KEYS], ignore_null_key=False)
    parts = [
        _rows(shifts, [("not_null", "staged_shifts", c, c) for c in not_null["staged_shifts"]]),
        _rows(tips, [("not_null", "staged_tips", c, c) for c in not_null["staged_tips"]]
              + [("unique", "staged_tips", ",".join(UNIQUE_CHECKS[0][1]), "_repeated")]),
        _rows(log, [("not_null", "staged_audit_log", "audit_id", "audit_id"), ("unique", "staged_audit_log", "audit_id", "_repeated")]),
        _rows(mart, [("not_null", "employee_payouts", c, c) for c in not_null["employee_payouts"]]
              + [("grain", "employee_payouts", ",".join(GRAIN_KEYS), "_repeated")]),
        check_reconciliation(pools, payouts, tolerance).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("reconciliation").alias("check"), F.lit("employee_payouts").alias("relation"),
            F.lit("total_payout").alias("columns"), F.col("n").alias("failures"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _checks_of(name: str) -> list[tuple[str, str, str]]:
    """(check, columns, profile column that counts its failures) of a relation's checks."""
    rows = [("not_null", column, f"_null_{column}") for column in dict(NOT_NULL_CHECKS)[name]]
    if name in dict(UNIQUE_CHECKS):
        rows.append(("unique", ",".join(dict(UNIQUE_CHECKS)[name]), "_repeated"))
    if name == "employee_payouts":
        rows += [("grain", ",".join(GRAIN_KEYS), "_repeated"), ("reconciliation", "total_payout", "_missed")]
    return rows


SUITE = tuple((check, name, columns) for name, _ in NOT_NULL_CHECKS for check, columns, _ in _checks_of(name))


def _daily_profile(relation: DataFrame, name: str, missed: DataFrame | None = None) -> DataFrame:
    """The relation's checks per business date, from one pass over its rows.

    Rows are counted by venue and key, then by venue, then by date. A key that spans venues is a failure once, and
    counts as failing in each of them.
    """
    columns = dict(NOT_NULL_CHECKS)[name]
    key = GRAIN_KEYS if name == "employee_payouts" else dict(UNIQUE_CHECKS).get(name, ())
    by_key = ["shift_date", "venue_id", *(k for k in key if k not in ("shift_date", "venue_id"))]
    rows = relation.groupBy(*by_key).agg(
        F.count("*").alias("_rows"), *(F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns)
    )
    repeated, first = F.lit(False), F.lit(True)
    if key:
        same_key = Window.partitionBy("shift_date", *(k for k in key if k != "shift_date"))
        repeated = F.sum("_rows").over(same_key) > 1
        if name != "employee_payouts":  # a key with a missing part is no key
            for part in key:
                repeated = repeated & F.col(part).isNotNull()
        first = F.min("venue_id").over(same_key).eqNullSafe(F.col("venue_id"))
    rows = rows.withColumns({"_again": repeated, "_counted": first})
    venues = rows.groupBy("shift_date", "venue_id").agg(
        F.sum("_rows").alias("_rows"),
        *(F.sum(f"_null_{c}").alias(f"_null_{c}") for c in columns),
        F.count_if(F.col("_again") & F.col("_counted")).alias("_repeated"), F.max("_again").alias("_fails"),
    )
    venues = venues.withColumn("_missed", F.lit(0))
    if missed is not None:
        counted = missed.groupBy("shift_date", "venue_id").agg(F.count("*").alias("_missed")).toDF("_day", "_venue", "_missed")
        same_day = (F.col("shift_date") == F.col("_day")) & (F.col("venue_id") == F.col("_venue"))
        venues = venues.drop("_missed").join(counted, same_day, "left").drop("_day", "_venue")
    checks = _checks_of(name)
    results = F.array(*(
        F.struct(
            F.lit(check).alias("check"), F.lit(name).alias("relation"), F.lit(shown).alias("columns"),
            F.coalesce(F.sum(c), F.lit(0)).alias("failures"),
            F.count_if(F.col("_fails") if c == "_repeated" else F.col(c) > 0).alias("failing_venues"),
        )
        for check, shown, c in checks
    ))
    days = venues.groupBy("shift_date").agg(F.sum("_rows").alias("rows_checked"), results.alias("results"))
    return days.select("shift_date", "rows_checked", F.inline("results")).select(
        "check", "relation", "columns", "shift_date", "rows_checked", "failures", "failing_venues"
    )


def checks_by_date(relations: dict[str, DataFrame], pools: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """All fifteen checks on every business date alone: rows checked, failures and how many venues fail.

    Over all dates, a check's failures add up to those of `check_suite`, as no key spans dates.
    """
    missed = check_reconciliation(pools, relations["employee_payouts"], tolerance)
    out = None
    for name, _ in NOT_NULL_CHECKS:
        part = _daily_profile(relations[name], name, missed if name == "employee_payouts" else None)
        out = part if out is None else out.unionByName(part)
    return out


def raise_on_failures(suite_rows: list) -> None:
    """Fail a run when any check row has failures above 0."""
    failed = [r for r in suite_rows if r["failures"] > 0]
    if failed:
        detail = "; ".join(f"{r['check']} {r['relation']}({r['columns']}): {r['failures']}" for r in failed)
        raise DataCheckFailed(f"{len(failed)} data checks failed: {detail}")
