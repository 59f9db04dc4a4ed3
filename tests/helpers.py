"""Small builders for hand-made test tables."""

import datetime as dt

POINT_SCHEMA = ("endpoint string, database string, measurement string, host string, "
                "ts timestamp_ntz, value double, received_at timestamp_ntz")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def points(spark, rows):
    """rows: (measurement, host, ts text, value[, received text]); one source."""
    out = []
    for r in rows:
        m, h, t, v = r[:4]
        rec = ts(r[4]) if len(r) > 4 else ts(t) + dt.timedelta(seconds=1)
        out.append(("local:8086", "metrics", m, h, ts(t), v, rec))
    return spark.createDataFrame(out, POINT_SCHEMA)


def lines(spark, file_col, file_name, texts):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)],
                                 f"{file_col} string, line_no int, line string")
