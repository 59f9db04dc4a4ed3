"""Shared preparation of report inputs: targets, windows and the points they select."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadlens.config import DEFAULT_ZONE, TRIM_SECONDS
from loadlens.operators.dims import reliable_checkpoint
from loadlens.operators.hosts import host_catalogue, match_hosts
from loadlens.operators.intervals import attach_windows, in_any_window
from loadlens.sources.control import load_selections, load_targets, load_windows
from loadlens.sources.points import land_points, tasks_for
from loadlens.sources.store import PointStore, current_points
from loadlens.sources.tables import read_table

TARGET_KEY = ["conf_file", "conf_line"]
WINDOW_KEY = ["range_file", "range_line"]


@dataclass
class Inputs:
    """The tables one report reads, already parsed. With a ``store``, reports take their points from there."""

    points: DataFrame
    targets: DataFrame
    windows: DataFrame
    selections: DataFrame
    selection_lines: DataFrame
    target_lines: DataFrame
    store: PointStore | None = None

    @classmethod
    def load(cls, spark: SparkSession, base: str, zone: str = DEFAULT_ZONE,
             trim_seconds: int = TRIM_SECONDS, stored: bool = False) -> "Inputs":
        """Read the tables of ``base``; ``stored`` brings its point store up to date and uses it."""
        # Reports read the parsed lines several times. Kept, they are parsed and planned once.
        kept = reliable_checkpoint if stored else lambda df: df
        target_lines = read_table(spark, base, "target_lines")
        selection_lines = read_table(spark, base, "selection_lines")
        return cls(
            points=read_table(spark, base, "metric_points"),
            targets=kept(prepared_targets(load_targets(target_lines))),
            windows=kept(prepared_windows(load_windows(read_table(spark, base, "window_lines"), zone, trim_seconds))),
            selections=load_selections(selection_lines),
            selection_lines=selection_lines,
            target_lines=target_lines,
            store=current_points(spark, base) if stored else None,
        )


def prepared_targets(targets: DataFrame) -> DataFrame:
    """Targets with their line number named ``conf_line``."""
    return targets.withColumnRenamed("line_no", "conf_line")


def prepared_windows(windows: DataFrame) -> DataFrame:
    """Windows with their line number named ``range_line``."""
    return windows.withColumnRenamed("line_no", "range_line")


def host_map(points: DataFrame, targets: DataFrame) -> DataFrame:
    """(target, host) pairs for the hosts reporting in ``points``, computed once.

    The map is as large as targets times matching hosts. It is checkpointed,
    since reports read it more than once and each reading would scan the points.
    """
    return reliable_checkpoint(match_hosts(targets, host_catalogue(points)).drop("n_points"))


def matched_points(points: DataFrame, targets: DataFrame, windows: DataFrame,
                   measurements: DataFrame | None = None, keep_null: bool = False,
                   bucket_seconds: int | None = None) -> DataFrame:
    """Landed points of each target (hosts pooled) inside each window.

    Everything that only looks at key columns runs before de-duplication: the
    windows, the inventory's hosts and, when given, the names in the table
    ``measurements``. The result carries the target and window columns, and
    ``bucket_utc`` if ``bucket_seconds`` is given.
    """
    pts = in_any_window(points, windows)
    if measurements is not None:
        pts = pts.join(F.broadcast(measurements.select("measurement").distinct()), "measurement", "left_semi")
    hosts = host_map(pts, targets)
    keys = hosts.select("endpoint", "database", "host").distinct()
    landed = land_points(pts.join(F.broadcast(keys), ["endpoint", "database", "host"], "left_semi"), tasks_for(points), bucket_seconds)
    if not keep_null:
        landed = landed.filter(F.col("value").isNotNull())
    return attach_windows(landed.join(F.broadcast(hosts), ["endpoint", "database", "host"]), windows)
