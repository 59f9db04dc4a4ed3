"""A landed point table with mergeable partials beside it, kept current by idempotent merges.

A merge lands new rows together with those that the table holds for the same hours, and writes the
result as new files. A manifest then names the merge that has an hour's rows. Files are never changed,
so a reader sees the table before or after a merge, and a merge that stopped half-way is not seen.
Landing the same rows twice changes nothing, so a merge may be repeated, and two at once do no harm
if they bring the same rows.

The partials hold count, sum, least, largest, first and last value of every series and bucket. Whatever
covers whole buckets can be put together from them without reading the points.
"""

from __future__ import annotations

import hashlib
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadlens.config import BUCKET_SECONDS
from loadlens.functions import floor_to_seconds
from loadlens.operators.dims import ensure_checkpoint_dir
from loadlens.operators.intervals import hour_bin
from loadlens.sources.points import POINT_COLUMNS, land_points, tasks_for
from loadlens.sources.tables import read_if_written

SERIES = ["endpoint", "database", "measurement", "host"]
_SERIES = "endpoint string, database string, measurement string, host string, "
POINT_SCHEMA = _SERIES + "ts timestamp_ntz, value double, received_at timestamp_ntz"
PARTIAL_SCHEMA = _SERIES + ("ts timestamp_ntz, n bigint, total double, low double, high double, first_at timestamp_ntz, first_value double, "
                            "last_at timestamp_ntz, last_value double, latest timestamp_ntz")
INPUTS = "state string, path string, length bigint, modified bigint"

#: Once the table lies in so many merges, the next one takes in the smaller half of them.
MOST_MERGES = 32


def partials_of(landed: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Partials of every series and bucket, whose start is ``ts``. ``latest`` also counts points without a value."""
    bucket = floor_to_seconds(F.col("ts"), bucket_seconds)
    valued = F.when(F.col("value").isNotNull(), F.col("ts"))
    return landed.groupBy(*SERIES, bucket.alias("_bucket")).agg(
        F.count("value").alias("n"), F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high"),
        F.min(valued).alias("first_at"), F.min_by("value", valued).alias("first_value"),
        F.max(valued).alias("last_at"), F.max_by("value", valued).alias("last_value"),
        F.max("ts").alias("latest")).withColumnRenamed("_bucket", "ts")


class PointStore:
    """The point table kept under ``root``, as it was when first read or last merged into.

    Without ``summed`` merges write no partials, for tables that no report is made from.
    """

    def __init__(self, spark: SparkSession, root: str, summed: bool = True):
        self.spark, self.root, self.summed = spark, root, summed
        self.known: dict[int, tuple[int, set[int]]] | None = None

    def merges(self) -> dict[int, tuple[int, set[int]]]:
        """Merges that still have an hour's newest rows: how many hours they wrote, and which of these are newest."""
        if self.known is not None:
            return self.known
        manifest = read_if_written(self.spark, f"{self.root}/merges")
        if manifest is None:
            return {}
        newest = manifest.groupBy("hour").agg(F.max("merge").alias("newest"))
        own = F.collect_set(F.when(F.col("merge") == F.col("newest"), F.col("hour"))).alias("live")
        rows = manifest.join(newest, "hour").groupBy("merge").agg(F.countDistinct("hour").alias("n"), own).where(F.size("live") > 0)
        self.known = {r.merge: (r.n, set(r.live)) for r in rows.collect()}
        return self.known

    def _read(self, table: str, schema: str, hours: set[int] | None) -> DataFrame:
        whole, parts = [], []
        for merge, (n, live) in sorted(self.merges().items()):
            wanted = live if hours is None else live & hours
            if len(wanted) == n:
                whole.append(f"{self.root}/{table}/{merge}")
            elif wanted:
                rows = self.spark.read.schema(schema).parquet(f"{self.root}/{table}/{merge}")
                # The range reaches the scan, where the hours alone don't.
                rows = rows.where((F.col("ts") >= _hour_start(min(wanted))) & (F.col("ts") < _hour_start(max(wanted) + 1)))
                # One parsed text; a literal each takes the driver as long as a small job.
                listed = ", ".join(f"{h}L" for h in sorted(wanted))
                parts.append(rows.withColumn("_hour", hour_bin(F.col("ts"))).where(f"_hour IN ({listed})").drop("_hour"))
        if whole:
            parts.append(self.spark.read.schema(schema).parquet(*whole))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def landed(self, hours: set[int] | None = None) -> DataFrame:
        """The current points, of all hours or of these (counted from 1970)."""
        return self._read("landed", POINT_SCHEMA, hours)

    def partials(self, hours: set[int] | None = None) -> DataFrame:
        return self._read("partials", PARTIAL_SCHEMA, hours)

    def merge(self, rows: DataFrame) -> set[int]:
        """Bring raw point rows into the table; returns the hours they fall in. Rows without a time are left out."""
        rows = rows.select(*POINT_COLUMNS).where(F.col("ts").isNotNull())
        self.known = None
        known = self.merges()
        touched = set()
        if known:
            touched = {r.hour for r in rows.select(hour_bin(F.col("ts")).alias("hour")).distinct().collect()}
            taken = set(touched)
            if len(known) >= MOST_MERGES:
                for _, live in sorted(known.values(), key=lambda m: len(m[1]))[: len(known) // 2]:
                    taken |= live
            rows = rows.unionByName(self.landed(taken))
        number = max([time.time_ns(), *(m + 1 for m in known)])
        land_points(rows, tasks_for(rows)).drop("day").sortWithinPartitions("ts").write.parquet(f"{self.root}/landed/{number}")
        written = self.spark.read.schema(POINT_SCHEMA).parquet(f"{self.root}/landed/{number}")
        if self.summed:
            partials_of(written).sortWithinPartitions("ts").write.parquet(f"{self.root}/partials/{number}")
        hours = {r.hour for r in written.select(hour_bin(F.col("ts")).alias("hour")).distinct().collect()}
        if hours:
            manifest = self.spark.createDataFrame([(number, h) for h in sorted(hours)], "merge bigint, hour bigint")
            manifest.coalesce(1).write.mode("append").parquet(f"{self.root}/merges")
        self.known = None
        return touched or hours


def _hour_start(hour: int) -> F.Column:
    return F.timestamp_add("HOUR", F.lit(hour), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def work_folder(spark: SparkSession, name: str, base: str) -> str:
    """The folder in which job ``name`` keeps its tables for the data folder ``base``.

    It is the same each time, so a later call goes on where the last one ended. Spark gives each
    application its own part of the checkpoint folder; this one lies beside those. Tables of another
    layout are left alone.
    """
    ensure_checkpoint_dir(spark)
    shared = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[0]
    return f"{shared}/loadlens-{name}-{hashlib.sha256((base + PARTIAL_SCHEMA).encode()).hexdigest()[:16]}"


class InputState:
    """State built from the files of input tables, valid as long as files are only added.

    ``folder`` is where the state belongs: a new one once a file that the old one knew is gone or changed.
    ``added`` are the files that it does not know yet, until they are recorded.
    """

    def __init__(self, spark: SparkSession, name: str, base: str, tables: tuple[str, ...] = ("metric_points",)):
        self.spark, self.root = spark, work_folder(spark, name, base)
        # Without the column ``content`` only the listing is read.
        files = spark.read.format("binaryFile").load([f"{base.rstrip('/')}/{t}.parquet" for t in tables])
        there = {tuple(r) for r in files.select("path", "length", F.unix_micros("modificationTime")).collect()}
        known = read_if_written(spark, f"{self.root}/inputs")
        states: dict[str, set] = {}
        for r in known.collect() if known is not None else []:
            states.setdefault(r.state, set()).add((r.path, r.length, r.modified))
        state = max(states, default="")
        if not state or not states[state] <= there:
            state = f"{time.time_ns():020d}"
        self.state, self.folder, self.added = state, f"{self.root}/{state}", sorted(there - states.get(state, set()))

    def record(self) -> None:
        if self.added:
            rows = self.spark.createDataFrame([(self.state, *f) for f in self.added], INPUTS)
            rows.coalesce(1).write.mode("append").parquet(f"{self.root}/inputs")
            self.added = []


def current_points(spark: SparkSession, base: str) -> PointStore:
    """The point table of ``base``, landed once and then brought up to date with the files added since."""
    inputs = InputState(spark, "points", base)
    store = PointStore(spark, inputs.folder)
    if inputs.added:
        store.merge(spark.read.schema(POINT_SCHEMA).parquet(*(path for path, *_ in inputs.added)))
        inputs.record()
    return store
