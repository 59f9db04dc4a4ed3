"""The aggregates a metric list may name, over (ts, value) points per group.

Every aggregate is computed without gathering a group's values in one task,
since one host or one series can hold a large share of all points:

* mean, sum, max, min, count, spread, stddev, first and last combine partial
  results per task (``first``/``last`` as struct minimum/maximum);
* mode counts each (group, value) first, then keeps the most frequent; the values of a group are
  dealt to a few tasks;
* integral reduces points to per-instant bounds, integrates within hour
  chunks and stitches the chunks;
* median brackets the middle of each group by a quantile sketch, counts what
  lies outside the bracket and sorts only the values inside.

All aggregates ignore NULL values; callers drop them first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from loadlens.config import SUPPORTED_AGGREGATES
from loadlens.functions import epoch_micros, seconds_between
from loadlens.operators.dims import reliable_checkpoint

#: Ranks of the sketch that brackets a median are off by at most one in so many.
BRACKET_ACCURACY = 1_000

#: Tasks that share the values of one group when its mode is sought.
MODE_SHARES = 16

ALGEBRAIC = ("mean", "sum", "max", "min", "count", "spread", "stddev", "first", "last")
HOLISTIC = ("median", "mode", "integral")


def _algebraic_expr(agg: str, value: str, ts: str):
    v = F.col(value)
    if agg == "mean":
        return F.avg(v)
    if agg == "sum":
        return F.sum(v)
    if agg == "max":
        return F.max(v)
    if agg == "min":
        return F.min(v)
    if agg == "count":
        return F.count(v).cast("double")
    if agg == "spread":
        return F.max(v) - F.min(v)
    if agg == "stddev":
        return F.stddev_samp(v)
    if agg == "first":
        return -F.min(F.struct(F.col(ts).alias("t"), (-v).alias("v")))["v"]
    if agg == "last":
        return F.max(F.struct(F.col(ts).alias("t"), v.alias("v")))["v"]
    raise ValueError(f"unknown aggregate {agg!r}")


def _mode(df: DataFrame, keys: list[str], value: str, tasks: int | None) -> DataFrame:
    # Few values of a series repeat, so counting them before the shuffle saves little. Afterwards each task
    # knows the most frequent value of its share.
    shared = df.select(*keys, value, F.pmod(F.xxhash64(value), F.lit(MODE_SHARES)).alias("_share"))
    dealt = shared.repartition(tasks, *keys, "_share") if tasks else shared.repartition(*keys, "_share")
    counted = dealt.groupBy(*keys, "_share", value).agg(F.count(F.lit(1)).alias("_n"))
    best = F.max(F.struct(F.col("_n").alias("n"), (-F.col(value)).alias("v")))
    return counted.groupBy(*keys).agg((-best["v"]).alias("value"))


def _integral(df: DataFrame, keys: list[str], value: str, ts: str) -> DataFrame:
    # Points at one instant are ordered by value: only the lowest one meets the
    # previous instant and only the highest one meets the next.
    # With the chunk among its keys, one shuffle serves all steps within a chunk.
    dealt = df.withColumn("_chunk", F.floor(epoch_micros(F.col(ts)) / F.lit(3_600_000_000))).repartition(*keys, "_chunk")
    inst = dealt.groupBy(*keys, "_chunk", ts).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts)
    nxt_ts = F.lead(ts).over(w)
    nxt_lo = F.lead("_lo").over(w)
    inst = inst.withColumn("_seg", (F.col("_hi") + nxt_lo) / 2 * seconds_between(F.col(ts), nxt_ts))
    chunks = inst.groupBy(*keys, "_chunk").agg(
        F.sum(F.coalesce(F.col("_seg"), F.lit(0.0))).alias("_inner"),
        F.min(F.struct(F.col(ts).alias("t"), F.col("_lo").alias("v"))).alias("_first"),
        F.max(F.struct(F.col(ts).alias("t"), F.col("_hi").alias("v"))).alias("_last"),
    )
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    prev = F.lag("_last").over(wc)
    cross = (prev["v"] + F.col("_first")["v"]) / 2 * seconds_between(prev["t"], F.col("_first")["t"])
    chunks = chunks.withColumn("_cross", F.coalesce(cross, F.lit(0.0)))
    return chunks.groupBy(*keys).agg((F.sum("_inner") + F.sum("_cross")).alias("value"))


def _median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    # A sketch of bounded size names two values of each group that its middle surely lies between. All
    # values outside are only counted, so what is sorted is a small share even of a very large group.
    rows = df.select(*keys, value)
    near = 4 / BRACKET_ACCURACY
    bounds = F.percentile_approx(value, [0.5 - near, 0.5 + near], BRACKET_ACCURACY)
    brackets = rows.groupBy(*keys).agg(bounds.alias("_bounds"), F.count(F.lit(1)).alias("_n"))
    r, b = rows.alias("_r"), brackets.alias("_b")
    same = reduce(lambda x, y: x & y, [F.col(f"_r.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in keys])
    v = F.col(f"_r.{value}")
    side = F.when(v < F.col("_bounds")[0], -1).when(v > F.col("_bounds")[1], 1).otherwise(0)
    sided = r.join(b, same).select(*[F.col(f"_r.{k}") for k in keys], "_n", side.alias("_side"), F.when(side == 0, v).alias("_v"))
    counted = sided.groupBy(*keys, "_n", "_side", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = counted.withColumn("_upto", F.sum("_c").over(Window.partitionBy(*keys).orderBy("_side", "_v")))

    def holds(rank):
        return ((rank <= F.col("_upto")) & (rank > F.col("_upto") - F.col("_c"))).cast("int")

    times = holds(F.floor((F.col("_n") + 1) / 2)) + holds(F.floor(F.col("_n") / 2) + 1)
    middle = ranked.withColumn("_times", times).filter("_times > 0")
    return middle.groupBy(*keys).agg((F.sum(F.col("_v") * F.col("_times")) / 2).alias("value"))


def aggregate(df: DataFrame, keys: list[str], agg: str, value: str = "value", ts: str = "ts", tasks: int | None = None) -> DataFrame:
    """One row per group of ``keys`` with column ``value`` holding ``agg`` of the values.

    ``tasks`` is how many tasks share the values where an aggregate must shuffle them all.
    """
    if agg in ALGEBRAIC:
        return df.groupBy(*keys).agg(_algebraic_expr(agg, value, ts).cast("double").alias("value"))
    if agg == "mode":
        return _mode(df, keys, value, tasks)
    if agg == "integral":
        return _integral(df, keys, value, ts)
    if agg == "median":
        return _median(df, keys, value)
    raise ValueError(f"unknown aggregate {agg!r}")


def aggregate_by_name(df: DataFrame, keys: list[str], aggs: list[str], agg_col: str = "agg",
                      value: str = "value", ts: str = "ts") -> DataFrame:
    """Each group uses the aggregate named in its ``agg_col`` (constant within a group).

    ``aggs`` lists the names that occur. The algebraic ones share one grouped
    pass that computes only those; every holistic one gets its own pass over
    the groups that ask for it. With more than one pass the input is
    checkpointed first, so the point table is read once.
    """
    unknown = sorted(set(aggs) - set(SUPPORTED_AGGREGATES))
    if unknown:
        raise ValueError(f"unsupported aggregates: {unknown}")
    group = list(keys) + [agg_col]
    parts = []
    algebraic = [a for a in ALGEBRAIC if a in aggs]
    branches = (1 if algebraic else 0) + sum(1 for a in HOLISTIC if a in aggs)
    if branches > 1:
        # Several passes read the same matched points: write them once instead
        # of scanning and joining the point table again for every pass.
        df = reliable_checkpoint(df.select(*group, value, ts))
    if algebraic:
        exprs = [_algebraic_expr(a, value, ts).cast("double").alias(f"_a_{a}") for a in algebraic]
        rows = df.filter(F.col(agg_col).isin(algebraic)).groupBy(*group).agg(*exprs)
        chosen = reduce(lambda acc, a: acc.when(F.col(agg_col) == a, F.col(f"_a_{a}")),
                        algebraic[1:], F.when(F.col(agg_col) == algebraic[0], F.col(f"_a_{algebraic[0]}")))
        parts.append(rows.select(*group, chosen.alias("value")))
    for a in HOLISTIC:
        if a in aggs:
            parts.append(aggregate(df.filter(F.col(agg_col) == a), group, a, value, ts))
    if not parts:
        return df.limit(0).select(*group, F.lit(None).cast("double").alias("value"))
    return reduce(DataFrame.unionByName, parts)


def approx_median(df: DataFrame, keys: list[str], value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Median within a rank error of about ``1/accuracy`` of the group size, from a
    mergeable quantile sketch of bounded size per group."""
    return df.groupBy(*keys).agg(F.percentile_approx(value, 0.5, accuracy).alias("value"))
