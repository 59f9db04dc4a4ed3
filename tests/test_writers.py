"""Round trips of the written outputs."""

import datetime as dt
import os
import shutil
import threading

import pytest
from loadlens.plans.discovery import discover_metrics, write_resolved_lists
from loadlens.plans.insight import report_gaps

T0 = dt.datetime(2024, 5, 12, 8, 0, 0)


def _merged(spark, tag_rows):
    rows = []
    for run_id, tags in tag_rows:
        for line, label, value in [(1, "mean_cpu", 1.5), (1, "sum_net", None), (2, "mean_cpu", 2.0), (2, "sum_net", 7.0)]:
            rows.append((run_id, f"run{run_id}", "c.conf", line, label, f"h{line}", T0, T0, value, tags))
    schema = ("run_id long, run_dir string, conf_file string, conf_line int, label string, host_alias string, "
              "start_time timestamp_ntz, end_time timestamp_ntz, value double, tags map<string,string>")
    return spark.createDataFrame(rows, schema)


def test_resolved_lists_keep_their_names_and_order(spark, scratch):
    rows = [("../mean list.txt", 2, "b"), ("../mean list.txt", 1, "z"), ("sum.txt", 1, "a")]
    write_resolved_lists(spark.createDataFrame(rows, "list_file string, position int, measurement string"), scratch)
    assert open(f"{scratch}/%2E%2E/mean list.txt").read() == "z\nb\n" and open(f"{scratch}/sum.txt").read() == "a\n"
