import datetime as dt

from pyspark.sql import functions as F

from loadlens.llm import warc

SCHEMA = "record_id string, url string, fetched_at timestamp, kind string, status int, headers map<string,string>, body string"


def at(hour):
    return dt.datetime(2024, 5, 6) + dt.timedelta(hours=hour)


def test_revisits_take_the_newest_older_answer(spark):
    """A made-up crawl."""
    full = lambda i, h, tag, url="http://A.example/x": (i, url, at(h), "response", 200, {"etag": tag, "date": str(h), "content-length": "9"}, f"page {i}")
    again = lambda i, h, headers, url="https://a.example:443/x#top": (i, url, at(h) if h is not None else None, "revisit", 304, headers, "")
    rows = [full("a", 0, '"1"'), full("b", 30, '"2"'), again("r1", 5, {"etag": 'W/"1"', "date": "5", "content-length": "0"}), again("r2", 60, {"etag": '"2"'}),
            again("r3", 70, {"etag": '"1"'}), again("r4", 80, None), again("r5", 0, {"etag": '"1"'}), again("r6", None, {"etag": '"1"'}),
            again("r7", 90, {"etag": '"2"'}, "http://b.example/"), again("r2", 60, {"etag": '"2"'}), (None, None, None, None, None, None, None)]
    found = warc.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    by_id = {r.record_id: r for r in found}
    assert {i: (r.outcome, r.source_id) for i, r in by_id.items()} == {
        "a": ("full", None), "b": ("full", None), "r1": ("resolved", "a"), "r2": ("resolved", "b"), "r3": ("changed", None), "r4": ("changed", None),
        "r5": ("missing", None), "r6": ("missing", None), "r7": ("missing", None), None: ("full", None)}
    assert by_id["r1"].headers == {"etag": 'W/"1"', "date": "5", "content-length": "9"}
    assert (by_id["r1"].body, by_id["r1"].status) == ("page a", 200)


def test_parsing_and_addresses(spark):
    record = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: http://x.example/\r\nWARC-Date: 2024-05-06T00:00:00Z\r\nWARC-Record-ID: 1"
              "\r\n\r\nHTTP/1.1 200 OK\r\nETag: \"a:b\"\r\nX: 1\r\nx: 2\r\n\r\nbody\r\n\r\nrest")
    rows = warc.parse_records(spark.createDataFrame([(record,), ("junk",), (None,), ("",)], "record string")).collect()
    assert (rows[0].record_id, rows[0].status, rows[0].headers, rows[0].body) == ("1", 200, {"etag": '"a:b"', "x": "2"}, "body\r\n\r\nrest")
    assert all(r.record_id is None and r.status is None for r in rows[1:])
    urls = ["HTTP://X.example:80?b=2&a=1#f", "//x.example/?a=1&b=2", "mailto:x", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string").select(warc.canonical_url(F.col("u")))
    assert [r[0] for r in df.collect()] == ["x.example/?a=1&b=2", "x.example/?a=1&b=2", "mailto:x", None]

