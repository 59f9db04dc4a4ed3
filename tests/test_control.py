from loadlens.sources import control
from helpers import lines


def test_targets_parse_and_quarantine(spark):
    df = lines(spark, "conf_file", "c.conf", [
        "# comment", "", "  10.0.0.1:8086,db,web1:front  ", "10.0.0.1:8086,db,db1",
        "10.0.0.1:8086,db,web2:", "10.0.0.1:8086,web3", "10.0.0.1:8086,db,web4:al:extra\r",
        "10.0.0.1:8086, ,web5", "10.0.0.1:8086,db,web1:front",
    ])
    good = {r.line_no: r for r in control.load_targets(df).collect()}
    assert set(good) == {3, 4, 5, 7, 9}
    assert (good[3].endpoint, good[3].database, good[3].host_pattern, good[3].alias) == ("10.0.0.1:8086", "db", "web1", "front")
    assert good[4].alias == "db1"
    assert good[5].alias == "web2"
    assert good[7].alias == "al"
    bad = {r.line_no for r in control.target_rejects(df).collect()}
    assert bad == {6, 8}


def test_windows_trim_convert_and_reject(spark):
    df = lines(spark, "range_file", "r.txt", [
        "2023-07-31 09:30:00,2023-07-31 09:33:00", " 2023-07-31 09:30:00 , 2023-07-31 09:31:00\r",
        "2024-05-10 09:00,2024-05-10 10:00:00", "2024-05-12 25:10:00,2024-05-12 26:00:00",
        "2024-05-12 10:00:00", "#2024-05-12 10:00:00,2024-05-12 11:00:00",
    ])
    good = {r.line_no: r for r in control.load_windows(df).collect()}
    assert set(good) == {1, 2}
    w = good[1]
    assert str(w.report_start) == "2023-07-31 09:31:00" and str(w.report_end) == "2023-07-31 09:32:00"
    assert str(w.start_utc) == "2023-07-31 06:01:00" and str(w.end_utc) == "2023-07-31 06:02:00"
    assert good[2].report_start > good[2].report_end
    assert {r.line_no for r in control.window_rejects(df).collect()} == {3, 4, 5}


def test_selections_patterns_labels_and_rejects(spark):
    a = lines(spark, "list_file", "lists/mean_metric_list.txt", [
        "netdata.cpu.user", "netdata.cpu.\\\\w*", "netdata.cpu.user", "netdata.ram. used\r", "# x", ""])
    b = lines(spark, "list_file", "lists/max_metric_list.txt", ["netdata.load", "load"])
    c = lines(spark, "list_file", "lists/p95_metric_list.txt", ["netdata.cpu.user", "# c"])
    df = a.unionByName(b).unionByName(c)
    good = {(r.list_file, r.line_no): r for r in control.load_selections(df).collect()}
    assert set(good) == {("lists/mean_metric_list.txt", 1), ("lists/mean_metric_list.txt", 2),
                         ("lists/mean_metric_list.txt", 4), ("lists/max_metric_list.txt", 1)}
    assert good[("lists/mean_metric_list.txt", 2)].is_pattern
    assert good[("lists/mean_metric_list.txt", 4)].metric == "netdata.ram.used"
    assert good[("lists/mean_metric_list.txt", 1)].label == "mean_cpu.user"
    rejects = {(r.file, r.line_no) for r in control.selection_rejects(df).collect()}
    assert rejects == {("lists/mean_metric_list.txt", 3), ("lists/max_metric_list.txt", 2),
                       ("lists/p95_metric_list.txt", 1)}


def test_transforms_order_and_quarantine(spark):
    rows = [("x", "t1.txt", 1, "sum:cpu"), ("x", "t1.txt", 2, "a"), ("x", "t1.txt", 3, "b"),
            ("x", "t0.txt", 1, "avg-bad"), ("x", "t0.txt", 2, "a"),
            ("x", "t2.txt", 1, "max:m"), ("x", "t2.txt", 2, "a"),
            ("x", "t3.txt", 1, " avg:mix "), ("x", "t3.txt", 2, "sum.cpu"), ("x", "t3.txt", 3, "a"),
            ("x", "notes.txt", 1, "sum:n"), ("x", "notes.txt", 2, "a")]
    df = spark.createDataFrame(rows, "transform_dir string, file_name string, line_no int, line string")
    good = {r.file_name: r for r in control.load_transforms(df).collect()}
    assert set(good) == {"t1.txt", "t3.txt"}
    assert good["t1.txt"].step == 1 and good["t3.txt"].step == 2
    assert good["t3.txt"].output_column == "avg.mix" and good["t3.txt"].inputs == ["sum.cpu", "a"]
    bad = {(r.file, r.line_no) for r in control.transform_rejects(df).collect()}
    assert bad == {("x/t0.txt", 1), ("x/t0.txt", 2), ("x/t2.txt", 1), ("x/t2.txt", 2)}
