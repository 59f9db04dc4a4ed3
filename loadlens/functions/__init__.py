"""Column expressions used across the jobs; all are built-in Spark functions."""

from loadlens.functions.text import clean_line, is_counted, basename, strip_prefix
from loadlens.functions.timefmt import (
    epoch_micros, from_epoch_micros, seconds_between, to_utc, to_local,
    parse_local, parse_utc, compact_stamp, floor_to_seconds, ntz_literal,
)
from loadlens.functions.labels import column_label, agg_from_file
from loadlens.functions.fields import csv_fields, stage_time, tag_pairs

__all__ = [
    "clean_line", "is_counted", "basename", "strip_prefix",
    "epoch_micros", "from_epoch_micros", "seconds_between", "to_utc", "to_local",
    "parse_local", "parse_utc", "compact_stamp", "floor_to_seconds", "ntz_literal",
    "column_label", "agg_from_file",
    "csv_fields", "stage_time", "tag_pairs",
]
