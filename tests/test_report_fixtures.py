"""Hand-computed report, series, discovery and derive cases."""

import pytest
from pyspark.sql import functions as F

from helpers import lines, points, ts
from loadlens.operators.aggregates import aggregate
from loadlens.operators.derive import derive
from loadlens.plans.discovery import discover_metrics_from, live_measurements
from loadlens.plans.inputs import Inputs, matched_points, prepared_targets, prepared_windows
from loadlens.sources.control import load_selections, load_targets, load_windows

POINTS = [
    ("netdata.cpu.user", "web1", "2023-07-31 06:00:59", 100.0),
    ("netdata.cpu.user", "web1", "2023-07-31 06:01:00", 1.0),
    ("netdata.cpu.user", "web1", "2023-07-31 06:01:05", 3.0),
    ("netdata.cpu.user", "web1", "2023-07-31 06:01:30", 5.0),
    ("netdata.cpu.user", "web1", "2023-07-31 06:02:00", 7.0),
    ("netdata.cpu.user", "web1", "2023-07-31 06:02:01", 100.0),
    ("netdata.cpu.user_nice", "web1", "2023-07-31 06:01:10", 9.0),
    ("netdata.cpu.user", "web10", "2023-07-31 06:01:10", 50.0),
    ("netdata.cpu.system", "db1", "2023-07-31 06:01:20", 2.0),
    ("netdata.cpu.system", "db1", "2023-07-31 06:01:55", 4.0),
]


@pytest.fixture()
def inputs(spark):
    target_lines = lines(spark, "conf_file", "c.conf", ["local:8086,metrics,web1:front", "local:8086,metrics,db1"])
    window_lines = lines(spark, "range_file", "r.txt", ["2023-07-31 09:30:00,2023-07-31 09:33:00",
                                                        "2023-07-31 09:30:00,2023-07-31 09:31:00"])
    mean_list = lines(spark, "list_file", "lists/mean_metric_list.txt", ["netdata.cpu.user"])
    sum_list = lines(spark, "list_file", "lists/sum_metric_list.txt", ["netdata.cpu.system"])
    selection_lines = mean_list.unionByName(sum_list)
    return Inputs(points=points(spark, POINTS),
                  targets=prepared_targets(load_targets(target_lines)),
                  windows=prepared_windows(load_windows(window_lines)),
                  selections=load_selections(selection_lines),
                  selection_lines=selection_lines, target_lines=target_lines)


@pytest.mark.parametrize("agg,want", [
    ("sum", 16.0), ("max", 7.0), ("min", 1.0), ("count", 4.0), ("spread", 6.0), ("stddev", 2.581989),
    ("median", 4.0), ("mode", 1.0), ("first", 1.0), ("last", 7.0), ("integral", 290.0)])
def test_first_cell_under_every_aggregate(inputs, agg, want):
    selected = inputs.points.sparkSession.createDataFrame([("netdata.cpu.user",)], "measurement string")
    pts = matched_points(inputs.points, inputs.targets, inputs.windows, measurements=selected)
    cell = pts.filter((F.col("alias") == "front") & (F.col("range_line") == 1))
    value = aggregate(cell, ["conf_file"], agg).collect()[0].value
    assert value == pytest.approx(want, abs=1e-6)


def test_discovery_expands_live_patterns(spark, inputs):
    selection_lines = lines(spark, "list_file", "lists/mean_metric_list.txt",
                            ["netdata.cpu.user", "netdata.cpu.\\\\w*"])
    targets = load_targets(inputs.target_lines)
    live = live_measurements(inputs.points, targets, as_of=ts("2023-07-31 06:02:00"), lookback_seconds=10)
    resolved = discover_metrics_from(load_selections(selection_lines), live).collect()
    got = sorted((r.position, r.measurement, r.source) for r in resolved)
    assert got == [(1, "netdata.cpu.user", "literal"), (2, "netdata.cpu.system", "discovered")]


def derived(spark, rows, steps):
    """rows: (k, label, value); steps: (op, output column, input columns)."""
    reports = spark.createDataFrame(rows, "k int, label string, value double")
    sets = [("set", f"t{i:02}.txt", i, *step) for i, step in enumerate(steps, 1)]
    transforms = spark.createDataFrame(sets, "transform_dir string, file_name string, step int, op string, output_column string, inputs array<string>")
    return {(r.k, r.column): r.value for r in derive(reports, ["k"], transforms).collect()}


def test_derive_sum_avg_and_drop(spark):
    rows = [(1, "a", 1.0), (1, "b", 3.0), (2, "a", 1.0), (2, "b", None), (3, "a", None), (3, "b", None)]
    got = derived(spark, rows, [("sum", "sum.cpu", ["a", "b"]), ("avg", "avg.cpu", ["a", "b"])])
    assert got == {(1, "sum.cpu"): 4.0, (1, "avg.cpu"): 2.0, (2, "sum.cpu"): 1.0, (2, "avg.cpu"): 1.0, (3, "sum.cpu"): 0.0, (3, "avg.cpu"): None}


def test_derive_chains_and_skips_missing(spark):
    rows = [(1, "a", 1.0), (1, "b", 2.0), (1, "c", 4.0)]
    got = derived(spark, rows, [("sum", "sum.x", ["a", "b"]), ("avg", "avg.y", ["sum.x", "c"]), ("sum", "sum.z", ["c", "nope"])])
    assert got == {(1, "avg.y"): 3.5}


def test_a_long_chain_of_averages(spark):
    steps = [("avg", f"avg.{i}", [f"avg.{i - 1}" if i else "a", f"avg.{i - 1}" if i else "a"]) for i in range(30)]
    assert derived(spark, [(1, "a", 1.5), (1, "b", 2.0)], steps) == {(1, "avg.29"): 1.5, (1, "b"): 2.0}


@pytest.fixture()
def never_broadcast_by_size(spark):
    """As if the control files were too large for Spark to broadcast them by itself."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()
