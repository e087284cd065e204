"""Continuous early clock-out capture from arriving shift export lines.

Each micro-batch is conformed, and its early clock-outs are appended to the audit log, stamped with the batch's processing
time. Refused lines go to the quarantine. An audit row's id follows from where its line arrived, so a line is logged once
however often the job stops, and also if it starts over with a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poolwise.operators.audit import audit_snapshots, named_uuid
from poolwise.plans.jobs import utc_now
from poolwise.plans.warehouse import Warehouse
from poolwise.schemas import SHIFT_LINES
from poolwise.settings import DEFAULT_SETTINGS, PoolSettings
from poolwise.sources.exports import conform_shift_lines, rejected_shift_lines
from poolwise.streaming.arrivals import arriving, start


def start_audit_capture(
    wh: Warehouse,
    landing: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    run_until_drained: bool = True,
    settings: PoolSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start logging early clock-outs from export line files (Parquet) arriving in `landing`."""
    place = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
    lines = arriving(wh.spark, landing, SHIFT_LINES, files_per_batch).select("*", place.alias("place"))

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        now = utc_now()
        typed = conform_shift_lines(batch.withColumn("file_name", F.col("place")))
        snapshots = wh.stage(audit_snapshots(typed, now, named_uuid(F.col("file_name")), settings), "snapshots")
        # Only the dates of the batch are read from the log.
        dates = [row[0] for row in snapshots.select("shift_date").distinct().collect()]
        logged = wh.table("clockout_log").where(F.col("shift_date").isin(dates)).select("audit_id")
        wh.load("clockout_log", snapshots.join(logged, "audit_id", "left_anti"), scattered=True)

        refused = rejected_shift_lines(batch).withColumns({"source": F.lit("shift_csv"), "run_date": F.lit(now.date())})
        known = wh.table("quarantine").where("source = 'shift_csv'").select("file_name", "line_no")
        wh.load("quarantine", refused.join(known, ["file_name", "line_no"], "left_anti"), part="shift_csv", scattered=True)

    return start(lines, log_batch, checkpoint, run_until_drained)
