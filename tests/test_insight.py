"""Reasons of empty cells, repeated runs and parameter effects on rows computed by hand."""

from dataclasses import replace

import pytest

from helpers import lines, points, ts
from loadlens.plans.insight import beside_previous, effects_of
from loadlens.plans.inputs import Inputs, prepared_targets, prepared_windows
from loadlens.sources.control import load_selections, load_targets, load_windows
from loadlens.sources.store import PointStore

REPORTS = "run_id long, conf_file string, conf_line int, label string, value double"


def stored_inputs(spark, folder, rows):
    """Report inputs over three targets, two windows and a store holding ``rows``."""
    store = PointStore(spark, f"{folder}/store")
    store.merge(points(spark, rows))
    target_lines = lines(spark, "conf_file", "c.conf", ["local:8086,metrics,web.*:web", "local:8086,metrics,db1", "local:8086,metrics,gone"])
    window_lines = lines(spark, "range_file", "r.txt", ["2024-05-12 12:30:00,2024-05-12 12:40:00", "2024-05-12 12:30:00,2024-05-12 12:31:00"])
    selection_lines = lines(spark, "list_file", "lists/stddev_metric_list.txt", ["cpu"]).union(
        lines(spark, "list_file", "lists/mean_metric_list.txt", ["disk"]))
    return Inputs(points=None, targets=prepared_targets(load_targets(target_lines)), windows=prepared_windows(load_windows(window_lines)),
                  selections=load_selections(selection_lines), selection_lines=selection_lines, target_lines=target_lines, store=store)


def test_repeats_pass_over_runs_without_a_report(spark):
    runs = spark.createDataFrame([
        (1, "a.xml", ts("2024-05-01 00:00:00")), (2, "a.xml", ts("2024-05-02 00:00:00")), (3, "a", ts("2024-05-03 00:00:00")),
        (4, "A.xml", ts("2024-05-04 00:00:00")), (5, "a.xml", ts("2024-05-03 00:00:00"))], "run_id long, workload string, submitted_at timestamp_ntz")
    rows = [(1, "c", 1, "x", 4.0), (1, "c", 1, "y", 0.0), (3, "c", 1, "x", 6.0), (3, "c", 1, "y", 1.0), (4, "c", 1, "x", 1.0),
            (5, "c", 1, "x", None), (5, "c", 1, "y", 2.0)]
    found = beside_previous(spark.createDataFrame(rows, REPORTS), runs).collect()
    assert {(r.run_id, r.label): (r.previous_run_id, r.value, r.previous_value, r.ratio) for r in found} == {
        (3, "x"): (1, 6.0, 4.0, 1.5), (3, "y"): (1, 1.0, 0.0, None), (5, "x"): (3, None, 6.0, None), (5, "y"): (3, 2.0, 1.0, 2.0)}


def test_a_run_counts_under_each_of_its_parameters(spark):
    rows = [(1, "c", 1, "x", 4.0, {"size": "4k", "workers": "8"}), (2, "c", 1, "x", 6.0, {"size": "4k"}),
            (3, "c", 1, "x", None, {"size": "4K", "workers": "8"})]
    found = effects_of(spark.createDataFrame(rows, REPORTS + ", tags map<string,string>")).collect()
    assert {(r.tag_key, r.tag_value): (r.n_runs, r.mean, r.min, r.max) for r in found} == {
        ("size", "4k"): (2, 5.0, 4.0, 6.0), ("size", "4K"): (0, None, None, None), ("workers", "8"): (1, 4.0, 4.0, 4.0)}
