"""Line cleaning for the text control files."""

from pyspark.sql import Column, functions as F


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return, then trim blanks (spaces and tabs)."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.regexp_replace(no_cr, "^[ \t]+|[ \t]+\\z", "")


def is_counted(cleaned: Column) -> Column:
    """A cleaned line counts unless it is empty or a '#' comment."""
    return (cleaned != F.lit("")) & ~cleaned.startswith("#")


def basename(path: Column) -> Column:
    """The last '/'-separated part of a path."""
    return F.regexp_extract(path, "([^/]*)\\z", 1)


def strip_prefix(name: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` from ``name`` when present."""
    return F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)).otherwise(name)
