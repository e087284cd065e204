"""The daily run without the nightly wait: export lines reach the raw tables, audit log and mart as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poolwise.operators.audit import audit_snapshots
from poolwise.plans.jobs import shift_rows, takings_rows, utc_now
from poolwise.plans.warehouse import Warehouse
from poolwise.schemas import SHIFT_LINES, TIP_LINES
from poolwise.settings import DEFAULT_SETTINGS, PoolSettings
from poolwise.sources.extract import accepted, read_rows
from poolwise.streaming.arrivals import add_and_pay, add_once, arriving, start


def start_continuous_run(
    wh: Warehouse,
    shift_landing: str,
    tip_landing: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    run_until_drained: bool = True,
    settings: PoolSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start loading, auditing and paying out export lines (Parquet) as they arrive, in any order and at any delay.

    A line is known by its file and number. Copies from a file that is picked up twice are dropped, however late they
    come. The numbers seen are kept in the query's state store, for which large deployments should choose RocksDB
    (spark.sql.streaming.stateStore.providerClass).
    """
    shifts = arriving(wh.spark, shift_landing, SHIFT_LINES, files_per_batch).withColumn("kind", F.lit("shifts"))
    tips = arriving(wh.spark, tip_landing, TIP_LINES, files_per_batch).withColumn("kind", F.lit("takings"))
    lines = shifts.unionByName(tips, allowMissingColumns=True).dropDuplicates(["kind", "file_name", "line_no"])

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        now, source = utc_now(), f"{checkpoint}#{batch_id}"
        rows = {kind: wh.stage(read_rows(kind, batch.where(F.col("kind") == kind)), f"{kind}_rows") for kind in ("shifts", "takings")}
        typed = {kind: accepted(read) for kind, read in rows.items()}
        add_once(wh, "clockout_log", audit_snapshots(typed["shifts"], now, settings=settings), source)
        refused = rows["shifts"].unionByName(rows["takings"], allowMissingColumns=True).where(F.size("bad_fields") > 0)
        add_once(wh, "quarantine", refused.withColumn("run_date", F.lit(now.date())), source)
        add_and_pay(wh, shift_rows(typed["shifts"], now), takings_rows(typed["takings"], now), source, settings)

    return start(lines, apply_batch, checkpoint, run_until_drained, keep=True)
