"""Streaming and incremental jobs end equal to their batch counterparts, also after a stop."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from helpers import lines, points
from loadlens.sources import store as store_module
from loadlens.sources import points as points_module
from loadlens.sources.points import land_points
from loadlens.streaming.live import live_cells_stream, live_series_stream
from loadlens.sources.store import PointStore, partials_of


@pytest.fixture()
def odd_dir(data_dir):
    path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "odd")
    return path


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _table(spark, folder, parts):
    """A small points table of ``folder``, written as a folder of part files."""
    rows = [("cpu", f"h{k % 5}", f"2024-05-06 10:{k % 60:02d}:00", float(k), f"2024-05-06 10:{k % 60:02d}:{k % 7 + 1:02d}") for k in range(90)]
    df = points(spark, rows)
    df.repartition(parts).write.parquet(f"{folder}/metric_points.parquet")
    return df


def _control_files(spark, folder, metric):
    for name, column, file, text in [
            ("target_lines", "conf_file", "c.conf", "local:8086,metrics,h.*:all"), ("window_lines", "range_file", "r.txt", "2024-05-06 13:30:00,2024-05-06 14:00:00"),
            ("selection_lines", "list_file", f"lists/{metric}_metric_list.txt", "cpu")]:
        lines(spark, column, file, [text]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_small_merge_rewrites_only_its_hours(spark, scratch):
    rows = [("cpu", "h", f"2024-05-06 {h:02d}:00:0{s}", float(s)) for h in range(10) for s in range(5)]
    store = PointStore(spark, scratch)
    assert len(store.merge(points(spark, rows))) == 10
    late = [("cpu", "h", "2024-05-06 03:00:01", 50.0, "2024-05-07 00:00:00"), ("cpu", "new", "2024-05-06 03:30:00", 1.0)]
    assert len(store.merge(points(spark, late))) == 1
    first, second = sorted(store.merges())
    assert store.merges()[first][0] == 10 and len(store.merges()[first][1]) == 9 and store.merges()[second][0] == 1
    assert spark.read.parquet(f"{scratch}/landed/{second}").count() == 6
    want = land_points(points(spark, rows).union(points(spark, late))).drop("day")
    assert _same(store.landed(), want)
    assert _same(store.partials(), partials_of(want).select(store.partials().columns))


def test_many_merges_are_brought_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_MERGES", 4)
    store, rows = PointStore(spark, scratch), [("cpu", "h", f"2024-05-06 {h:02d}:00:00", float(h)) for h in range(7)]
    for row in rows:
        store.merge(points(spark, [row]))
    assert len(store.merges()) <= 4 and _same(store.landed(), land_points(points(spark, rows)).drop("day"))


def test_more_points_are_landed_in_more_tasks(spark, monkeypatch):
    rows = points(spark, [("cpu", "h", "2024-05-06 00:00:00", float(v), "2024-05-06 00:00:09") for v in range(9)]
                  + [("cpu", "h", "2024-05-06 00:00:00", None, "2024-05-06 00:00:09"), ("cpu", None, "2024-05-06 00:00:00", 1.0)])
    few = points_module.tasks_for(rows)
    monkeypatch.setattr(points_module, "POINTS_PER_TASK", 1)
    assert few < points_module.tasks_for(rows) == 11
    assert sorted(r.value for r in land_points(rows, 11).collect()) == [1.0, 8.0]


def test_an_hour_of_a_series_is_landed_by_one_task(spark):
    rows = points(spark, [("cpu", h, f"2024-05-06 0{hour}:{m:02d}:00", 1.0) for h in ("a", "b") for hour in (1, 2) for m in range(60)])
    hours = land_points(rows, 7).select("host", F.hour("ts"), F.spark_partition_id()).distinct()
    assert hours.count() == 4


def test_a_bucket_of_all_hosts_is_landed_by_one_task(spark):
    rows = points(spark, [("cpu", f"h{k}", f"2024-05-06 01:00:{s:02d}", 1.0) for k in range(9) for s in (1, 9, 11, 19)])
    landed = land_points(rows, 7, bucket_seconds=10)
    assert landed.count() == 36 and landed.select("bucket_utc", F.spark_partition_id()).distinct().count() == 2
