"""Report values from a point store.

Most aggregates of a window are put together from the stored partials of the buckets that lie wholly
inside it. Only for the two buckets that its bounds cut are points read. Median, mode, deviation and
integral need every point of the window.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from loadlens.config import BUCKET_SECONDS, LOOKBACK_SECONDS
from loadlens.functions import floor_to_seconds, ntz_literal
from loadlens.operators.aggregates import aggregate_by_name
from loadlens.operators.dims import reliable_checkpoint
from loadlens.operators.hosts import match_hosts
from loadlens.operators.intervals import attach_windows, hour_bin, valid_windows
from loadlens.sources.store import SERIES, PointStore

SOURCE = ["endpoint", "database", "host"]

MERGEABLE = ("mean", "sum", "max", "min", "count", "spread", "first", "last")


def merged(agg: str) -> Column:
    """The aggregate of all values that the grouped partials stand for."""
    if agg == "mean":
        return F.sum("total") / F.sum("n")
    if agg == "sum":
        return F.sum("total")
    if agg == "count":
        return F.sum("n").cast("double")
    if agg in ("max", "min"):
        return F.max("high") if agg == "max" else F.min("low")
    if agg == "spread":
        return F.max("high") - F.min("low")
    if agg == "first":  # of several values at the first instant the largest
        return -F.min(F.struct("first_at", (-F.col("first_value")).alias("v")))["v"]
    if agg == "last":
        return F.max(F.struct("last_at", "last_value"))["last_value"]
    raise ValueError(f"{agg!r} can't be merged from partials")


def hours_of(windows: DataFrame) -> tuple[set[int], set[int]]:
    """The hours that the windows touch, counted from 1970, and those that their first and last buckets lie in."""
    # The first bucket may begin before the window does.
    low, high = floor_to_seconds(F.col("start_utc"), BUCKET_SECONDS), F.col("end_utc")
    spans = valid_windows(windows).select(hour_bin(low).alias("low"), hour_bin(high).alias("high")).distinct().collect()
    return {h for s in spans for h in range(s.low, s.high + 1)}, {h for s in spans for h in s}


def inner_and_edges(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both as windows with bounds ``_from`` and ``_to``: starts of the buckets wholly inside, and the pieces of the cut ones."""
    step = F.make_dt_interval(secs=F.lit(BUCKET_SECONDS))
    low, high = floor_to_seconds(F.col("start_utc"), BUCKET_SECONDS), floor_to_seconds(F.col("end_utc"), BUCKET_SECONDS)
    valid = valid_windows(windows)
    inner = valid.withColumn("_from", low + step).withColumn("_to", high - step)
    first = F.struct(F.col("start_utc").alias("a"), F.least("end_utc", low + step - F.expr("interval 1 microsecond")).alias("b"))
    last = F.struct(high.alias("a"), F.col("end_utc").alias("b"))
    pieces = valid.withColumn("_piece", F.explode(F.when(low == high, F.array(first)).otherwise(F.array(first, last))))
    return inner, pieces.withColumn("_from", F.col("_piece.a")).withColumn("_to", F.col("_piece.b")).drop("_piece")


def window_values(store: PointStore, targets: DataFrame, windows: DataFrame, names: DataFrame, keys: list[str],
                  bucket_seconds: int | None = None) -> DataFrame:
    """Values of each target (hosts pooled), window and name that have data: ``keys``, agg and value.

    ``names`` has measurement, label and agg. The keys may be columns of the three tables, host, and
    bucket_utc if ``bucket_seconds`` is given, a multiple of the width of partials.
    """
    if (bucket_seconds or 0) % BUCKET_SECONDS:
        raise ValueError(f"buckets of {bucket_seconds} s can't be put together from {BUCKET_SECONDS} s")

    def in_buckets(rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket_utc", floor_to_seconds(F.col("ts"), bucket_seconds)) if bucket_seconds else rows

    names = names.select("measurement", "label", "agg")
    aggs = {r.agg for r in names.select("agg").distinct().collect()}
    hours, edge_hours = hours_of(windows)
    partials = store.partials(hours)
    hosts = reliable_checkpoint(match_hosts(targets, partials.select(*SOURCE).where("host is not null").distinct()
                                            .withColumn("n_points", F.lit(0))).drop("n_points"))

    def asked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(wanted), "measurement").join(F.broadcast(hosts), SOURCE)

    parts = []
    if simple := sorted(aggs & {*MERGEABLE}):
        wanted = names.where(F.col("agg").isin(simple))
        inner, edges = inner_and_edges(windows)
        points = store.landed(edge_hours).where("value is not null")
        at, value = F.col("ts"), F.col("value")
        cut = attach_windows(asked(points, wanted), edges, "_from", "_to").select(
            "*", F.lit(1).cast("bigint").alias("n"), value.alias("total"), value.alias("low"), value.alias("high"),
            at.alias("first_at"), value.alias("first_value"), at.alias("last_at"), value.alias("last_value"))
        both = attach_windows(asked(partials.where("n > 0"), wanted), inner, "_from", "_to").drop("latest").unionByName(
            cut.drop("value", "received_at"))
        rows = in_buckets(both).groupBy(*keys, "agg").agg(*[merged(a).alias(f"_{a}") for a in simple])
        chosen = reduce(lambda out, a: out.when(F.col("agg") == a, F.col(f"_{a}")), simple[1:], F.when(F.col("agg") == simple[0], F.col(f"_{simple[0]}")))
        parts.append(rows.select(*keys, "agg", chosen.alias("value")))
    if others := sorted(aggs - {*MERGEABLE}):
        wanted = names.where(F.col("agg").isin(others))
        points = attach_windows(asked(store.landed(hours).where("value is not null"), wanted), windows)
        parts.append(aggregate_by_name(in_buckets(points), keys, others).select(*keys, "agg", "value"))
    return reduce(DataFrame.unionByName, parts)


def live_in_store(store: PointStore, targets: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Measurements with a value in the last seconds of the table on some inventory host, and on how many. Only the last hours are read."""
    hours = {h for _, live in store.merges().values() for h in live}
    latest = store.partials({max(hours)}).agg(F.max("latest")).first()[0] if hours else dt.datetime(1970, 1, 1)
    since = latest - dt.timedelta(seconds=lookback_seconds)
    recent = {h for h in hours if h >= (since - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1)}
    series = store.partials(recent).where(F.col("last_at") >= ntz_literal(since)).select(*SERIES).distinct()
    found = match_hosts(targets, series.where("host is not null").withColumn("n_points", F.lit(0)).select(*SERIES, "n_points"))
    known = found.select(*SOURCE).distinct()
    return series.join(known, SOURCE, "left_semi").groupBy("endpoint", "database", "measurement").agg(F.countDistinct("host").alias("n_hosts"))
