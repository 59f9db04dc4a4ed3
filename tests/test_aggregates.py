"""Aggregates against a brute-force computation on small groups with ties and repeats."""

import datetime as dt
import random
import statistics

import pytest

from loadlens.operators.aggregates import aggregate, approx_median
from loadlens.operators.dims import every_combination

START = dt.datetime(2024, 5, 6, 0, 0, 0)


def _groups(seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in range(12):
        n = [1, 2, 3, 4, 7, 50][g % 6]
        for i in range(n):
            t = START + dt.timedelta(seconds=rnd.choice([0, 0, 5, 61, 3600, 3605, 7300]) + i // 3)
            v = float(rnd.choice([1, 2, 2, 3, -4.5, 10]))
            rows.append((g, t, v))
    return rows


def _brute(rows, agg):
    by = {}
    for g, t, v in rows:
        by.setdefault(g, []).append((t, v))
    out = {}
    for g, pts in by.items():
        vals = sorted(v for _, v in pts)
        srt = sorted(pts)
        if agg == "median":
            out[g] = statistics.median(vals)
        elif agg == "mode":
            counts = {v: vals.count(v) for v in vals}
            best = max(counts.values())
            out[g] = min(v for v, c in counts.items() if c == best)
        elif agg == "integral":
            out[g] = sum((a[1] + b[1]) / 2 * (b[0] - a[0]).total_seconds() for a, b in zip(srt, srt[1:]))
        elif agg == "first":
            t0 = srt[0][0]
            out[g] = max(v for t, v in pts if t == t0)
        elif agg == "last":
            t1 = srt[-1][0]
            out[g] = max(v for t, v in pts if t == t1)
        elif agg == "stddev":
            out[g] = statistics.stdev(vals) if len(vals) > 1 else None
        elif agg == "spread":
            out[g] = max(vals) - min(vals)
    return out


@pytest.mark.parametrize("agg", ["median", "mode", "integral", "first", "last", "stddev", "spread"])
def test_aggregate_matches_brute_force(spark, agg):
    rows = _groups()
    df = spark.createDataFrame(rows, "g int, ts timestamp_ntz, value double").repartition(5)
    got = {r.g: r.value for r in aggregate(df, ["g"], agg).collect()}
    want = _brute(rows, agg)
    assert set(got) == set(want)
    for g in want:
        if want[g] is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(want[g], rel=1e-9, abs=1e-9), (agg, g)


def test_approx_median_rank_bound(spark):
    rows = _groups(11)
    df = spark.createDataFrame(rows, "g int, ts timestamp_ntz, value double")
    got = {r.g: r.value for r in approx_median(df, ["g"]).collect()}
    for g in got:
        vals = sorted(v for gg, _, v in rows if gg == g)
        n = len(vals)
        lo = max(1, int(0.49 * n))
        hi = min(n, -(-51 * n // 100))
        assert vals[lo - 1] <= got[g] <= vals[hi - 1]


def test_median_of_hot_group_spanning_partitions(spark):
    # One group holds most rows, so the range shuffle splits it over many tasks.
    rnd = random.Random(3)
    rows = [(0, START + dt.timedelta(seconds=i), float(rnd.randint(0, 500))) for i in range(4001)]
    rows += [(1, START, 5.0), (1, START, 7.0)]
    df = spark.createDataFrame(rows, "g int, ts timestamp_ntz, value double").repartition(7)
    got = {r.g: r.value for r in aggregate(df, ["g"], "median").collect()}
    assert got[0] == statistics.median([v for g, _, v in rows if g == 0])
    assert got[1] == 6.0


def test_interval_join_counts_each_window_once(spark):
    from loadlens.operators.intervals import attach_windows
    pts = spark.createDataFrame([(START + dt.timedelta(minutes=m), float(m)) for m in (0, 30, 59, 61, 125)],
                                "ts timestamp_ntz, value double")
    windows = spark.createDataFrame([
        ("a", 1, START, START + dt.timedelta(hours=2)),
        ("a", 2, START + dt.timedelta(minutes=30), START + dt.timedelta(minutes=61)),
        ("a", 3, START + dt.timedelta(minutes=30), START + dt.timedelta(minutes=61)),
        ("a", 4, START + dt.timedelta(hours=3), START),
    ], "range_file string, range_line int, start_utc timestamp_ntz, end_utc timestamp_ntz")
    got = sorted((r.range_line, r.value) for r in attach_windows(pts, windows).collect())
    assert got == [(1, 0.0), (1, 30.0), (1, 59.0), (1, 61.0),
                   (2, 30.0), (2, 59.0), (2, 61.0), (3, 30.0), (3, 59.0), (3, 61.0)]


def test_median_of_a_group_that_is_mostly_one_value(spark):
    rows = [("a", 0.0)] * 900 + [("a", float(k)) for k in range(1, 101)] + [("b", 1.0), ("b", 4.0)]
    df = spark.createDataFrame(rows, "g string, value double")
    assert dict(aggregate(df, ["g"], "median").collect()) == {"a": 0.0, "b": 2.5}


def test_grids_are_joined_not_written_into_the_plan(spark, capsys):
    left, right = spark.range(3000).toDF("a"), spark.range(2000).toDF("b")
    grid = every_combination(left, right)
    assert grid.count() == 6_000_000
    grid.explain()
    assert len(capsys.readouterr().out) < 5_000


def test_the_values_of_a_mode_are_dealt_to_as_many_tasks_as_asked(spark):
    rows = spark.createDataFrame([("a", START, 0.0), ("a", START, -0.0), ("a", START, 1.0), ("b", START, 2.0)], "k string, ts timestamp_ntz, value double")
    found = aggregate(rows, ["k"], "mode", tasks=23)
    assert ", 23), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert {r.k: r.value for r in found.collect()} == {"a": 0.0, "b": 2.0}
