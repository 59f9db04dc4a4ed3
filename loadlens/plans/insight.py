"""Questions that finished reports raise: why cells are empty, whether repeats held, and what a parameter changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from loadlens.operators.hosts import match_hosts
from loadlens.plans.discovery import discover_in
from loadlens.plans.inputs import TARGET_KEY, WINDOW_KEY, Inputs, host_map
from loadlens.plans.partials import SOURCE
from loadlens.plans.report import host_report_of, report_cells
from loadlens.plans.runs import compare_runs, run_inputs, run_reports_of
from loadlens.sources.points import land_points, tasks_for
from loadlens.sources.store import SERIES, PointStore
from loadlens.sources.tables import read_table

#: Aggregates that may be undefined although there are values.
MAY_LACK_VALUE = ("stddev",)


def last_seen_in(store: PointStore, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`last_seen_of`, from a point store."""
    series = store.partials().where("host is not null").groupBy(*SERIES).agg(F.max("last_at").alias("last_at"))
    hosts = match_hosts(targets, series.select(*SOURCE).distinct().withColumn("n_points", F.lit(0)))
    seen = series.join(hosts.select(*TARGET_KEY, *SOURCE), SOURCE).groupBy(*TARGET_KEY, "measurement").agg(F.max("last_at").alias("last_seen"))
    return seen.select(*TARGET_KEY).distinct(), seen


def last_seen_of(inputs: Inputs, selections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The targets that ever reported, and per target and selected measurement the time of the last point with a value."""
    if inputs.store is not None:
        return last_seen_in(inputs.store, inputs.targets)
    hosts = host_map(inputs.points, inputs.targets).select(*TARGET_KEY, *SOURCE)
    asked = inputs.points.join(selections.select("measurement").distinct(), "measurement", "left_semi").join(
        hosts.select(*SOURCE).distinct(), SOURCE, "left_semi")
    last = land_points(asked, tasks_for(inputs.points)).where("value is not null").groupBy(*SERIES).agg(F.max("ts").alias("last_at"))
    seen = last.join(hosts, SOURCE).groupBy(*TARGET_KEY, "measurement").agg(F.max("last_at").alias("last_seen"))
    return hosts.select(*TARGET_KEY).distinct(), seen


def explain_gaps(report: DataFrame, inputs: Inputs, selections: DataFrame) -> DataFrame:
    """Why each empty cell of a host report is empty, and when the target's metric was last seen.

    The first reason that applies: ``window`` (nothing is left of it after trimming), ``host`` (the target
    never reported), ``metric`` (it never reported this one), ``time`` (not inside the window) or
    ``undefined`` (the values there don't give the aggregate).
    """
    reporting, seen = last_seen_of(inputs, selections)
    hosts = reporting.withColumn("reports", F.lit(True))
    cell = TARGET_KEY + WINDOW_KEY + ["label"]
    counted = selections.where(F.col("agg").isin(*MAY_LACK_VALUE)).withColumn("agg", F.lit("count"))
    gaps = report.where("value is null").drop("value")
    if counted.isEmpty():
        gaps = gaps.withColumn("present", F.lit(None).cast("double"))
    else:
        present = report_cells(inputs, inputs.windows, counted, WINDOW_KEY)
        gaps = gaps.join(present.select(*cell, F.col("value").alias("present")), cell, "left")
    gaps = gaps.join(hosts, TARGET_KEY, "left").join(seen, [*TARGET_KEY, "measurement"], "left")
    reason = (F.when(F.col("start_time") > F.col("end_time"), "window").when(F.col("reports").isNull(), "host")
              .when(F.col("last_seen").isNull(), "metric").when(F.col("present").isNull(), "time").otherwise("undefined"))
    return gaps.select(*cell, reason.alias("reason"), "last_seen")


def beside_previous(reports: DataFrame, workload_runs: DataFrame) -> DataFrame:
    """Report rows of repeated load tests with the values of the previous reported run of the same workload."""
    workload = F.replace("workload", F.lit(".xml"), F.lit(""))
    known = workload_runs.join(reports.select("run_id").distinct(), "run_id", "left_semi")
    before = F.lag("run_id").over(Window.partitionBy(workload).orderBy("submitted_at", "run_id"))
    pairs = known.select("run_id", before.alias("previous_run_id")).where("previous_run_id is not null")
    key = [*TARGET_KEY, "label"]
    earlier = reports.select(F.col("run_id").alias("previous_run_id"), *key, F.col("value").alias("previous_value"))
    rows = reports.join(pairs, "run_id").join(earlier, ["previous_run_id", *key], "left")
    ratio = F.when(F.col("previous_value") != 0, F.col("value") / F.col("previous_value"))
    return rows.select("run_id", "previous_run_id", *key, "value", "previous_value", ratio.alias("ratio"))


def effects_of(merged: DataFrame) -> DataFrame:
    """Each metric over all runs that share a parameter's value. A run counts under each of its parameters."""
    tagged = merged.select(F.explode("tags").alias("tag_key", "tag_value"), *TARGET_KEY, "label", "value")
    return tagged.groupBy("tag_key", "tag_value", *TARGET_KEY, "label").agg(
        F.count("value").alias("n_runs"), F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))


def report_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Reason and last sight of every empty cell in the host report of ``base``."""
    inputs = Inputs.load(spark, base)
    selections = discover_in(inputs)
    return explain_gaps(host_report_of(inputs, selections), inputs, selections)


def compare_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every repeated load test of ``base`` beside the previous run of its workload."""
    inputs, runs, resolved = run_inputs(spark, base)
    return beside_previous(run_reports_of(inputs, runs, resolved), read_table(spark, base, "workload_runs"))


def parameter_effects(spark: SparkSession, base: str) -> DataFrame:
    """How each metric of ``base`` changes with each parameter of its load tests."""
    return effects_of(compare_runs(spark, base))
