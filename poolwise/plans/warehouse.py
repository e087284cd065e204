"""The raw tables, audit log, quarantine and payout mart of one deployment, as catalog tables on shared storage.

Tables are external Parquet tables under one root folder, partitioned by business date, so a new session can reopen
them and the data outlives any executor.

Loaded tables are never rewritten. Every load adds its rows in partitions of its own and then enters the load log: which
venues and dates it covers, how many rows it brought, and whether they replace what was there. Rows count once their load
is entered, until a later load replaces their venue and date. Therefore

* loading one venue leaves the files of all others alone, and loads that run at the same time lose nothing;
* a load that stops half-way leaves nothing behind that counts, and can simply run again;
* a venue and date without rows is cleared by its entry alone.

Each of these tables is a view of that name over its rows and the log. Loads that bring a few rows for each of many dates,
as micro-batches do, keep them in one folder sorted by date, since a folder for each date would cost far more than its
rows. The payout mart, which is computed from them, is
a plain table whose dates are overwritten.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolwise.schemas import AUDIT_LOG, CHECK_HISTORY, EMPLOYEES, PAYOUT_HISTORY, PAYOUTS, SHIFTS, TAKINGS

QUARANTINE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("bad_fields", T.ArrayType(T.StringType())),
    T.StructField("run_date", T.DateType()),
])
RUN_LOG = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("batch_time", T.TimestampNTZType()),
    T.StructField("step", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("state", T.StringType()),
])
LOAD_LOG = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("replaces", T.BooleanType()),
    T.StructField("rows", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("load_id", T.StringType()),
])

# Table name -> (schema, partition column, if any).
TABLES = {
    "shift_entries": (SHIFTS, "shift_date"),
    "daily_takings": (TAKINGS, "shift_date"),
    "clockout_log": (AUDIT_LOG, "shift_date"),
    "quarantine": (QUARANTINE, "run_date"),
    "payout_mart": (PAYOUTS, "shift_date"),
    "payout_history": (PAYOUT_HISTORY, "shift_date"),
    "check_history": (CHECK_HISTORY, "shift_date"),
    "run_log": (RUN_LOG, "run_date"),
    "load_log": (LOAD_LOG, "relation"),
    "employees": (EMPLOYEES, None),
}
LOADED = ("shift_entries", "daily_takings", "clockout_log", "quarantine")

# Tables written a few rows at a time, where a layout by date would cost more than it saves.
SMALL_TABLES = ("run_log", "employees")


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory (spark.checkpoint.dir)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for tables and staging")
    return os.path.join(base, *parts)


def fingerprint(*columns: str) -> F.Column:
    """An aggregate that changes with any value of a set of rows, but not with their order."""
    row = F.xxhash64(*columns)
    return F.concat_ws(
        ":", F.count("*").cast("string"), F.sum(row.cast("decimal(38,0)")).cast("string"),
        F.sum(F.xxhash64(row, F.lit("again")).cast("decimal(38,0)")).cast("string"),
    )


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """The tables of one deployment: a catalog database whose tables live under `root`."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "poolwise_" + hashlib.md5(self.root.encode()).hexdigest()[:12]

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str | None = None) -> "Warehouse":
        """Create the database, tables and views if absent, and register existing partitions."""
        wh = cls(spark, root, database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database}` LOCATION '{wh.root}/_catalog'")
        for table, (schema, part) in TABLES.items():
            stored, parts, columns = wh.stored(table), [part] if part else [], _ddl(schema)
            if table in LOADED:
                parts, columns = ["load_id", part], f"{columns}, load_id string"
            elif table == "load_log":
                parts = [part, "load_id"]
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {wh.name(stored)} ({columns}) USING parquet "
                + (f"PARTITIONED BY ({', '.join(parts)}) " if parts else "") + f"LOCATION '{wh.location(stored)}'"
            )
            if parts and wh._exists(wh.location(stored)):
                spark.sql(f"ALTER TABLE {wh.name(stored)} RECOVER PARTITIONS")
        for table in LOADED:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {wh.name(wh.scattered(table))} ({_ddl(TABLES[table][0])}, load_id string) "
                f"USING parquet PARTITIONED BY (load_id) LOCATION '{wh.location(wh.scattered(table))}'"
            )
            if wh._exists(wh.location(wh.scattered(table))):
                spark.sql(f"ALTER TABLE {wh.name(wh.scattered(table))} RECOVER PARTITIONS")
            spark.sql(wh._view_of_what_counts(table))
        return wh

    def _view_of_what_counts(self, table: str) -> str:
        schema, part = TABLES[table]
        columns = ", ".join(schema.fieldNames())
        return f"""
            CREATE OR REPLACE VIEW {self.name(table)} AS
            SELECT {columns} FROM (
              SELECT {columns}, load_id FROM {self.name(self.stored(table))}
              UNION ALL SELECT {columns}, load_id FROM {self.name(self.scattered(table))}
            ) JOIN (
              SELECT venue_id AS _venue, day AS _day, collect_list(load_id) AS _loads FROM (
                SELECT *, max(CASE WHEN replaces THEN load_id END) OVER (PARTITION BY relation, venue_id, day) AS _last
                FROM {self.name('load_log')} WHERE relation = '{table}' OR relation LIKE '{table}-%'
              ) WHERE load_id >= coalesce(_last, '') GROUP BY venue_id, day
            ) ON venue_id = _venue AND {part} = _day AND array_contains(_loads, load_id)"""

    def _files(self, path: str):
        """The Hadoop file system of a path, and the path for it."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _exists(self, path: str) -> bool:
        files, place = self._files(path)
        return files.exists(place)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def stored(self, table: str) -> str:
        """The catalog table that holds the files of a table; for loaded tables, those of all loads."""
        return f"{table}_loads" if table in LOADED else table

    def scattered(self, table: str) -> str:
        """The catalog table for those loads of a loaded table that have no folder for each date."""
        return f"{table}_scattered"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def table(self, table: str) -> DataFrame:
        """The table with columns in the relation's published order."""
        schema = TABLES[table][0]
        return self.spark.table(self.name(table)).select(*[f.name for f in schema.fields])

    def _in_table_order(self, table: str, df: DataFrame) -> DataFrame:
        # Inserts bind by position, and the catalog keeps the partition columns last.
        types = {f.name: f.dataType for f in TABLES[table][0].fields}
        order = self.spark.table(self.name(table)).columns
        return df.select(*[F.col(c).cast(types[c]).alias(c) for c in order])

    def _laid_out(self, table: str, df: DataFrame) -> DataFrame:
        """Bring the rows of a date together before a write, so that it gets few files.

        The rows are shuffled once. Adaptive execution then splits large dates over several tasks and joins small ones,
        by the sizes it has measured.
        """
        return df if table in SMALL_TABLES else df.hint("rebalance", TABLES[table][1])

    def load(
        self, table: str, df: DataFrame, covered: DataFrame | None = None, replaces: bool = True, part: str | None = None,
        source: str | None = None, scattered: bool = False,
    ) -> str:
        """Add rows to a loaded table; returns the load's id.

        `covered` names the venues and days that the load is about (venue_id, day, and optionally source and
        fingerprint); with `replaces`, its rows take the place of earlier ones there, also where it has none. Rows
        outside are ignored. Without `covered`, the load adds its rows to what is there, and the log names `source`.
        Loads of different `part`s of a table do not replace each other's rows. `scattered` rows, a few for each of many
        dates, are kept in one folder.
        """
        load_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        day = TABLES[table][1]
        if scattered:
            sorted_rows = df.hint("rebalance", day).sortWithinPartitions(day)
            df = self._add_folder(table, self.scattered(table), sorted_rows, {"load_id": load_id})
        else:
            self._add_dates(table, df, load_id, day)
        entries = df.groupBy("venue_id", F.col(day).alias("day")).agg(F.count("*").alias("rows"))
        if covered is None:
            entries, replaces = entries.withColumns({"source": F.lit(source), "fingerprint": F.lit(None)}), False
        else:
            given = {c: F.col(c) if c in covered.columns else F.lit(None) for c in ("source", "fingerprint")}
            entries = covered.withColumns(given).join(entries, ["venue_id", "day"], "left")
        entries = entries.withColumns({"replaces": F.lit(replaces), "rows": F.coalesce("rows", F.lit(0))})
        self._enter(entries, f"{table}-{part}" if part else table, load_id)
        return load_id

    def _enter(self, entries: DataFrame, relation: str, load_id: str) -> None:
        """Enter a load in the log; from then on its rows count."""
        # Few entries get one file; many are computed and written by several tasks.
        self._add_folder("load_log", "load_log", entries.hint("rebalance"), {"relation": relation, "load_id": load_id})

    def _new_rows(self, table: str, df: DataFrame, load: dict[str, str]) -> DataFrame:
        """Rows with the columns that the files of a load have."""
        return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[table][0].fields if f.name not in load))

    def _register(self, stored: str, partitions: list[str]) -> None:
        if partitions:
            added = " ".join(f"PARTITION ({partition})" for partition in partitions)
            self.spark.sql(f"ALTER TABLE {self.name(stored)} ADD IF NOT EXISTS {added}")

    def _add_folder(self, table: str, stored: str, df: DataFrame, load: dict[str, str]) -> DataFrame:
        """Write a load's rows to one folder, which no other write touches, and register it; returns the written rows."""
        place = "/".join([self.location(stored), *(f"{key}={value}" for key, value in load.items())])
        rows = self._new_rows(table, df, load)
        rows.write.parquet(place)
        self._register(stored, [", ".join(f"{key} = '{value}'" for key, value in load.items())])
        return self.spark.read.schema(rows.schema).parquet(place)

    def _add_dates(self, table: str, df: DataFrame, load_id: str, day: str) -> None:
        """Write a load's rows to a folder of its own with one for each date, and register these."""
        stored = self.stored(table)
        place = f"{self.location(stored)}/load_id={load_id}"
        with self._write_settings():
            self._laid_out(table, self._new_rows(table, df, {})).write.partitionBy(day).parquet(place)
        files, folder = self._files(place)
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        self._register(stored, [
            f"load_id = '{load_id}', {day} = '{name.partition('=')[2]}'" for name in names if name.startswith(f"{day}=2")
        ])

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows; existing rows and files are untouched."""
        if table in LOADED:
            self.load(table, df)
        else:
            with self._write_settings():
                self._laid_out(table, self._in_table_order(table, df)).write.insertInto(self.name(table), overwrite=False)

    def has_load(self, table: str, source: str) -> bool:
        """Whether rows from a named source have been added to a table."""
        return not self.table("load_log").where((F.col("relation") == table) & (F.col("source") == source)).isEmpty()

    def loads(self, *load_ids: str) -> DataFrame:
        """What the load log has of some loads: a row for each venue and day."""
        return self.table("load_log").where(F.col("load_id").isin(*load_ids))

    def rows_of(self, table: str, load_id: str) -> DataFrame:
        """The rows that one load brought."""
        columns = TABLES[table][0].fieldNames()
        dated, scattered = (
            self.spark.table(self.name(stored)).where(F.col("load_id") == load_id).select(*columns)
            for stored in (self.stored(table), self.scattered(table))
        )
        return dated.unionByName(scattered)

    def last_loads(self, relation: str) -> DataFrame:
        """venue_id, day and the fingerprint of the source rows that the last load with one saw there."""
        seen = self.table("load_log").where((F.col("relation") == relation) & F.col("fingerprint").isNotNull())
        return seen.groupBy("venue_id", "day").agg(F.max_by("fingerprint", "load_id").alias("fingerprint"))

    def state(self) -> str:
        """A text that changes with every load of a raw table."""
        loads = self.table("load_log").where(F.col("relation").isin("shift_entries", "daily_takings"))
        return ":".join(map(str, loads.agg(F.count_distinct("load_id"), F.max("load_id")).first()))

    @contextmanager
    def _write_settings(self, overwrite: str = "static"):
        """Session settings for one write: the partition overwrite mode, and one task per core even for little data.

        A partition's files cost far more than a few rows, so they are written side by side. Catalog inserts take the mode
        from the session, so mart writes from one session should not run concurrently on other threads.
        """
        settings = {
            "spark.sql.sources.partitionOverwriteMode": overwrite,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
        before = {key: self.spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            self.spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in before.items():
                self.spark.conf.set(key, value)

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write `df` once to a fresh staging folder under the root and read it back.

        The result no longer depends on its inputs (lineage is cut), survives lost
        executors, and is computed exactly once however often it is read.
        """
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def rebuild(self, table: str, df: DataFrame) -> None:
        """Replace the whole of a plain table with `df`."""
        with self._write_settings("static"):
            self._laid_out(table, self._in_table_order(table, df)).write.insertInto(self.name(table), overwrite=True)

    def replace_dates(self, table: str, content: DataFrame, dates: list[dt.date]) -> None:
        """Make `content` the complete new rows of each date in `dates` of a plain table.

        Rows of `content` outside `dates` are ignored; dates with no content end up
        empty. Other dates are not touched.
        """
        dates = sorted(set(dates))
        if not dates:
            return
        part = TABLES[table][1]
        staged = self.stage(self._in_table_order(table, content.where(F.col(part).isin(dates))), table)
        present = {r[0] for r in staged.select(part).distinct().collect()}
        with self._write_settings("dynamic"):
            self._laid_out(table, staged).write.insertInto(self.name(table), overwrite=True)
        types = {f.name: f.dataType.simpleString() for f in TABLES[table][0].fields}
        keep = [c for c in self.spark.table(self.name(table)).columns if c != part]
        nothing = ", ".join(f"CAST(NULL AS {types[c]}) AS `{c}`" for c in keep)
        emptied = [d for d in dates if d not in present]
        held = self.table(table).where(F.col(part).isin(emptied)).select(part).distinct().collect() if emptied else []
        for d in sorted(r[0] for r in held):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (`{part}` = DATE'{d.isoformat()}') "
                f"SELECT {nothing} WHERE false"
            )
