"""Interval join of points with report windows.

A pure range condition plans as a nested loop. Each window is instead
exploded into the hour bins it touches and each point gets its own hour bin,
so the join is an equi-join on the bin with the inclusive range as residual.
A point meets every window holding it exactly once, since it has one bin.

Points crowd into few hours, those of the tests. They must not be shuffled by
hour, so the windows, lines of control files or runs, go to the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loadlens.functions import epoch_micros, ntz_literal

_HOUR_US = 3_600_000_000


def valid_windows(windows: DataFrame, start: str = "start_utc", end: str = "end_utc") -> DataFrame:
    """Windows that can hold a point: both bounds present and not inverted."""
    return windows.filter(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))


def hour_bin(ts) -> F.Column:
    return F.floor(epoch_micros(ts) / F.lit(_HOUR_US))


def time_bounds(windows: DataFrame, start: str = "start_utc", end: str = "end_utc"):
    """Earliest start and latest end over valid windows, for a literal scan filter."""
    return valid_windows(windows, start, end).agg(F.min(start), F.max(end)).first()


def in_any_window(points: DataFrame, windows: DataFrame, start: str = "start_utc", end: str = "end_utc") -> DataFrame:
    """Keep points that some window holds. The overall span reaches the Parquet scan,
    and what lies between windows goes before any shuffle of points."""
    lo, hi = time_bounds(windows, start, end)
    if lo is None:
        return points.limit(0)
    p = points.filter((F.col("ts") >= ntz_literal(lo)) & (F.col("ts") <= ntz_literal(hi))).alias("_p")
    w = _binned(windows, start, end).select("_bin", start, end).distinct().alias("_w")
    cond = (hour_bin(F.col("_p.ts")) == F.col("_w._bin")) & F.col("_p.ts").between(F.col(f"_w.{start}"), F.col(f"_w.{end}"))
    return p.join(F.broadcast(w), cond, "left_semi")


def _binned(windows: DataFrame, start: str, end: str) -> DataFrame:
    return valid_windows(windows, start, end).withColumn(
        "_bin", F.explode(F.sequence(hour_bin(F.col(start)), hour_bin(F.col(end)))))


def attach_windows(points: DataFrame, windows: DataFrame, start: str = "start_utc",
                   end: str = "end_utc") -> DataFrame:
    """Pair each point with every window where ``start <= ts <= end``.

    The window side carries all its columns; ``points`` must not share names
    with it except through the bin.
    """
    pts = points.withColumn("_bin", hour_bin(F.col("ts")))
    w = _binned(windows, start, end).alias("_w")
    p = pts.alias("_p")
    cond = (F.col("_p._bin") == F.col("_w._bin")) & F.col("_p.ts").between(F.col(f"_w.{start}"), F.col(f"_w.{end}"))
    joined = p.join(F.broadcast(w), cond)
    keep = [F.col(f"_p.{c}") for c in points.columns] + [F.col(f"_w.{c}") for c in windows.columns]
    return joined.select(*keep)
