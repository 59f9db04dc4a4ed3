"""Live views over a point stream: 10-second series means and report cells."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadlens.config import BUCKET_SECONDS
from loadlens.functions import floor_to_seconds
from loadlens.operators.dims import reliable_checkpoint
from loadlens.operators.intervals import hour_bin, valid_windows
from loadlens.plans.discovery import discover_in
from loadlens.plans.inputs import TARGET_KEY, WINDOW_KEY, Inputs
from loadlens.plans.report import REPORT_COLUMNS, complete_report, host_report_of
from loadlens.sources.store import SERIES, PointStore
from loadlens.sources.tables import content_digest, read_if_written
from loadlens.streaming.upsert import point_stream, stream_folder



def series_partials(batch: DataFrame, bucket_seconds: int, lateness_minutes: int) -> DataFrame:
    """Count and sum per series and bucket of the rows of one micro-batch that arrived
    before their bucket closed plus the lateness limit."""
    bucket = floor_to_seconds(F.col("ts"), bucket_seconds)
    deadline = F.col("bucket_utc") + F.make_dt_interval(secs=F.lit(bucket_seconds), mins=F.lit(lateness_minutes))
    rows = batch.filter(F.col("value").isNotNull()).withColumn("bucket_utc", bucket)
    rows = rows.filter(F.col("received_at") < deadline)
    return rows.groupBy(*SERIES, "bucket_utc").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))


def start_live_series(points: DataFrame, root: str, bucket_seconds: int = BUCKET_SECONDS,
                      lateness_minutes: int = 10, trigger_once: bool = True):
    """Keep per-batch partial sums of every series bucket under ``root``.

    Each micro-batch writes only its own partials (replaced on replay), so no
    state grows in memory; :func:`live_series_of` combines them.
    """
    def write(df, epoch):
        (series_partials(df, bucket_seconds, lateness_minutes).withColumn("batch", F.lit(f"s{epoch}"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{root}/partials"))

    writer = points.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/stream-checkpoint")
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def live_series_of(spark: SparkSession, root: str) -> DataFrame:
    """Current count and mean of every series bucket from the partials under ``root``."""
    parts = read_if_written(spark, f"{root}/partials")
    if parts is None:
        parts = spark.createDataFrame([], f"{', '.join(f'{c} string' for c in SERIES)}, bucket_utc timestamp_ntz, n bigint, total double")
    out = parts.groupBy(*SERIES, "bucket_utc").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return out.select(*SERIES, "bucket_utc", F.col("n").cast("bigint").alias("n"),
                      (F.col("total") / F.col("n")).alias("mean"))


def live_series_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the points of ``base`` into live 10-second series; returns the result."""
    root = stream_folder(spark, "live-series", base)
    start_live_series(point_stream(spark, base), root).awaitTermination()
    return live_series_of(spark, root)


def refresh_cells(store: PointStore, root: str, inputs: Inputs, selections: DataFrame, hours: set[int] | None = None) -> None:
    """Compute the cells of the windows that touch ``hours`` anew, or of all windows, and keep them under ``root``."""
    windows = inputs.windows
    if hours is not None:
        own = F.sequence(hour_bin(F.col("start_utc")), hour_bin(F.col("end_utc")))
        known = store.spark.createDataFrame([(sorted(hours),)], "_hours array<bigint>")
        windows = reliable_checkpoint(valid_windows(windows).crossJoin(known).where(F.arrays_overlap(own, "_hours")).drop("_hours"))
        if windows.isEmpty():
            return
    cells = host_report_of(replace(inputs, windows=windows, store=store), selections)
    (cells.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*WINDOW_KEY).parquet(f"{root}/cells"))


def start_live_cells(points: DataFrame, root: str, cells_root: str, inputs: Inputs, selections: DataFrame,
                     trigger_once: bool = True):
    """Upsert every micro-batch into the point store under ``root`` and refresh the cells of the
    windows its points fall in."""
    def write(df, epoch):
        store = PointStore(df.sparkSession, root)
        if hours := store.merge(df):
            refresh_cells(store, cells_root, inputs, selections, hours)

    writer = points.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/stream-checkpoint")
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def live_cells_of(spark: SparkSession, root: str, inputs: Inputs, selections: DataFrame) -> DataFrame:
    """The report as kept under ``root``; windows that no batch touched have no values."""
    win = inputs.windows.select(*WINDOW_KEY, F.col("report_start").alias("start_time"), F.col("report_end").alias("end_time"))
    base = inputs.targets.select(*TARGET_KEY, F.col("alias").alias("host_alias"))
    cells = read_if_written(spark, f"{root}/cells")
    values = None if cells is None else cells.select(*TARGET_KEY, *WINDOW_KEY, "label", "value")
    return complete_report(base, win, selections, values, WINDOW_KEY).select(*REPORT_COLUMNS)


def live_cells_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the points of ``base`` while keeping the host report current; returns it.

    Cells belong to the inventory, windows and resolved lists that they were computed for. When one of
    these has changed, all cells are computed anew from the stored points before the stream goes on.
    """
    inputs = Inputs.load(spark, base)
    selections = discover_in(inputs)
    root = stream_folder(spark, "live-cells", base)
    cells_root = f"{root}/{content_digest(inputs.targets, inputs.windows, selections)}"
    store = PointStore(spark, root)
    if store.merges() and read_if_written(spark, f"{cells_root}/cells") is None:
        refresh_cells(store, cells_root, inputs, selections)
    start_live_cells(point_stream(spark, base), root, cells_root, inputs, selections).awaitTermination()
    return live_cells_of(spark, cells_root, inputs, selections)
