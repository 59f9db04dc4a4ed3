"""Defaults shared by the report jobs.

Every job takes these as keyword arguments; the values below are the
conventions of the monitoring setup the reports were designed for.
"""

# Zone of the wall-clock times written in control files and shown in reports.
DEFAULT_ZONE = "Asia/Tehran"

# Seconds cut from each end of a test window before it is reported.
TRIM_SECONDS = 60

# Width of a chart bucket, in seconds.
BUCKET_SECONDS = 10

# How far back from "now" a measurement must have reported to count as live.
LOOKBACK_SECONDS = 10

# Aggregates a metric list may name (the list file's name up to its first '_').
SUPPORTED_AGGREGATES = (
    "mean", "sum", "max", "min", "count", "spread", "stddev",
    "median", "mode", "first", "last", "integral",
)

# Prefix dropped from a measurement name when it becomes a report label.
LABEL_PREFIX = "netdata."

# Transformation operations and the prefix each puts on its output column.
TRANSFORM_OPS = ("sum", "avg")

# Local time format of control files and stage records.
LOCAL_FORMAT = "yyyy-MM-dd HH:mm:ss"
