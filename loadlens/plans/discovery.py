"""Wildcard discovery: which measurements report now, and how metric lists resolve.

A list line such as ``netdata.system.cpu.\\w*`` stands for every measurement
currently reporting whose name it matches. Patterns run against the distinct
live names (a small table), never against the points themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from loadlens.config import LABEL_PREFIX, LOOKBACK_SECONDS
from loadlens.functions import column_label, ntz_literal
from loadlens.operators.dims import reliable_checkpoint
from loadlens.operators.hosts import host_catalogue, match_hosts, restrict_to_sources
from loadlens.plans.inputs import Inputs
from loadlens.plans.partials import live_in_store
from loadlens.sources.control import load_selections, load_targets, pattern_regex
from loadlens.sources.publish import output_folder, path_below, publish_each
from loadlens.sources.points import land_points
from loadlens.sources.tables import read_table


def latest_ts(points: DataFrame):
    """Latest point time, the default "now" of discovery."""
    return points.agg(F.max("ts").alias("m")).collect()[0].m


def live_measurements(points: DataFrame, targets: DataFrame, as_of: dt.datetime | None = None,
                      lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Measurements with a non-NULL landed value in ``[as_of - lookback, as_of]`` on
    some inventory host, per endpoint and database, with the number of such hosts."""
    if as_of is None:
        as_of = latest_ts(points)
    if as_of is None:
        return points.limit(0).select("endpoint", "database", "measurement", F.lit(0).cast("bigint").alias("n_hosts"))
    hi = ntz_literal(as_of)
    lo = hi - F.make_dt_interval(secs=F.lit(lookback_seconds))
    recent = restrict_to_sources(points, targets).filter((F.col("ts") >= lo) & (F.col("ts") <= hi))
    landed = land_points(recent).filter(F.col("value").isNotNull())
    hosts = match_hosts(targets, host_catalogue(landed)).select("endpoint", "database", "host").distinct()
    live = landed.join(hosts, ["endpoint", "database", "host"], "left_semi")
    return live.groupBy("endpoint", "database", "measurement").agg(
        F.countDistinct("host").alias("n_hosts"))


def discover_metrics_from(selections: DataFrame, live: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Resolve metric lists: literal lines in order, then the live names each file's
    patterns match (ascending, skipping names already listed in that file).

    A discovered entry whose label an earlier entry (files by path, then
    position) already has is dropped.
    """
    literal = selections.filter(~F.col("is_pattern")).select(
        "list_file", "line_no", "agg", F.col("metric").alias("measurement"), "label")
    literal = literal.withColumn(
        "position", F.row_number().over(Window.partitionBy("list_file").orderBy("line_no")))
    patterns = selections.filter(F.col("is_pattern")).select(
        "list_file", "agg", pattern_regex(F.col("metric")).alias("regex"))
    names = live.select("measurement").distinct()
    found = names.join(patterns, F.regexp_like(F.col("measurement"), F.col("regex")))
    found = found.select("list_file", "agg", "measurement").distinct()
    found = found.join(literal.select("list_file", "measurement"), ["list_file", "measurement"], "left_anti")
    n_literal = literal.groupBy("list_file").agg(F.count(F.lit(1)).alias("_n"))
    found = found.join(n_literal, "list_file", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    found = found.withColumn(
        "position",
        F.col("_n") + F.row_number().over(Window.partitionBy("list_file").orderBy("measurement")))
    found = found.withColumn("label", column_label(F.col("agg"), F.col("measurement"), prefix))
    entries = literal.select("list_file", "position", "agg", "measurement", "label",
                             F.lit("literal").alias("source")).unionByName(
        found.select("list_file", "position", "agg", "measurement", "label", F.lit("discovered").alias("source")))
    first = F.row_number().over(Window.partitionBy("label").orderBy("list_file", "position"))
    entries = entries.withColumn("_first", first)
    entries = entries.filter((F.col("source") == "literal") | (F.col("_first") == 1)).drop("_first")
    return entries.select(F.col("list_file"), F.col("position").cast("int").alias("position"),
                          "agg", "measurement", "label", "source")


def discover_metrics_of(points: DataFrame, targets: DataFrame, selection_lines: DataFrame,
                        as_of: dt.datetime | None = None,
                        lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Resolved selections: load the lists, find live names, expand the patterns."""
    selections = load_selections(selection_lines)
    if selections.filter(F.col("is_pattern")).limit(1).count() == 0:
        live = points.sparkSession.createDataFrame([], "endpoint string, database string, measurement string, n_hosts bigint")
    else:
        live = live_measurements(points, targets, as_of, lookback_seconds)
    return reliable_checkpoint(discover_metrics_from(selections, live))


def discover_in(inputs: Inputs) -> DataFrame:
    """Resolved selections of report inputs, by what reports at the end of their points."""
    targets = inputs.targets.withColumnRenamed("conf_line", "line_no")
    if inputs.store is None:
        return discover_metrics_of(inputs.points, targets, inputs.selection_lines)
    return reliable_checkpoint(discover_metrics_from(inputs.selections, live_in_store(inputs.store, targets)))


def write_resolved_lists(resolved: DataFrame, path: str) -> None:
    """Write each resolved list as the text file ``path/<list file>``, one name per line. The lists read are never touched."""
    publish_each(resolved, ["list_file"], path_below, path, ["position"], {"measurement": "value"}, fmt="text")


def live_measurements_query(spark: SparkSession, base: str) -> DataFrame:
    """Measurements reporting on inventory hosts in the last 10 s of the data."""
    points = read_table(spark, base, "metric_points")
    targets = load_targets(read_table(spark, base, "target_lines"))
    return live_measurements(points, targets)


def discover_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metric lists of ``base`` with wildcard lines replaced by live measurements, also written to ``metric_lists``."""
    points = read_table(spark, base, "metric_points")
    targets = load_targets(read_table(spark, base, "target_lines"))
    resolved = discover_metrics_of(points, targets, read_table(spark, base, "selection_lines"))
    write_resolved_lists(resolved, f"{output_folder(spark, base)}/metric_lists")
    return resolved
