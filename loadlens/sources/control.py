"""Parsing of the control files that drive a report.

Control files arrive as tables of raw lines (file, 1-based line number, text).
Each loader keeps the good lines as typed rows and sends the others, with a
reason, to a quarantine frame so that nobody loses a line silently.

The tables are small by nature (hand-written files), but every step here is an
ordinary DataFrame transformation, so many files are parsed in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from loadlens.config import DEFAULT_ZONE, SUPPORTED_AGGREGATES, TRANSFORM_OPS, TRIM_SECONDS, LABEL_PREFIX
from loadlens.functions import (
    agg_from_file, basename, clean_line, column_label, is_counted, parse_local, to_utc,
)

QUARANTINE_COLUMNS = ["source", "file", "line_no", "line", "reason"]


def _counted(lines: DataFrame) -> DataFrame:
    cleaned = lines.withColumn("_text", clean_line(F.col("line")))
    return cleaned.filter(is_counted(F.col("_text")))


def _rejects(df: DataFrame, source: str, file_col) -> DataFrame:
    return df.filter(F.col("_reason").isNotNull()).select(
        F.lit(source).alias("source"),
        file_col.alias("file"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("line"),
        F.col("_reason").alias("reason"),
    )


# --------------------------------------------------------------------------- targets

def _parse_targets(target_lines: DataFrame) -> DataFrame:
    df = _counted(target_lines)
    parts = F.split(F.col("_text"), ",", 3)
    host_part = F.trim(F.get(parts, 2))
    hp = F.split(host_part, ":", 3)
    endpoint = F.trim(F.get(parts, 0))
    database = F.trim(F.get(parts, 1))
    pattern = F.trim(F.get(hp, 0))
    alias = F.trim(F.get(hp, 1))
    reason = (
        F.when(F.size(parts) < 3, F.lit("fewer than three comma-separated fields"))
        .when(endpoint == "", F.lit("empty endpoint"))
        .when(database == "", F.lit("empty database"))
        .when(host_part == "", F.lit("empty host part"))
    )
    return df.select(
        "conf_file", "line_no", "line",
        endpoint.alias("endpoint"),
        database.alias("database"),
        pattern.alias("host_pattern"),
        F.when(alias.isNull() | (alias == ""), pattern).otherwise(alias).alias("alias"),
        reason.alias("_reason"),
    )


def load_targets(target_lines: DataFrame) -> DataFrame:
    """Host inventory: ``endpoint,database,host_pattern[:alias]`` per counted line.

    The host part splits at its first ':'; an absent or empty alias falls back
    to the pattern. Repeated lines stay separate targets, keyed by file and line.
    """
    return _parse_targets(target_lines).filter(F.col("_reason").isNull()).select(
        "conf_file", F.col("line_no").cast("int").alias("line_no"),
        "endpoint", "database", "host_pattern", "alias",
    )


def target_rejects(target_lines: DataFrame) -> DataFrame:
    """Inventory lines that do not parse, with the reason."""
    return _rejects(_parse_targets(target_lines), "target_lines", F.col("conf_file"))


# --------------------------------------------------------------------------- windows

def _parse_windows(window_lines: DataFrame, zone: str, trim_seconds: int) -> DataFrame:
    df = _counted(window_lines)
    fields = F.split(F.col("_text"), ",", -1)
    start_txt = F.trim(F.get(fields, 0))
    end_txt = F.trim(F.get(fields, 1))
    start = parse_local(start_txt)
    end = parse_local(end_txt)
    reason = (
        F.when(F.size(fields) != 2, F.lit("needs exactly two comma-separated times"))
        .when(start.isNull(), F.lit("start is not a valid yyyy-MM-dd HH:mm:ss time"))
        .when(end.isNull(), F.lit("end is not a valid yyyy-MM-dd HH:mm:ss time"))
    )
    trim = F.make_dt_interval(secs=F.lit(trim_seconds))
    return (
        df.select("range_file", "line_no", "line",
                  F.when(F.size(fields) == 2, start).alias("start_local"),
                  F.when(F.size(fields) == 2, end).alias("end_local"),
                  reason.alias("_reason"))
        .withColumn("report_start", F.col("start_local") + trim)
        .withColumn("report_end", F.col("end_local") - trim)
        .withColumn("start_utc", to_utc(F.col("report_start"), zone))
        .withColumn("end_utc", to_utc(F.col("report_end"), zone))
    )


def load_windows(window_lines: DataFrame, zone: str = DEFAULT_ZONE,
                 trim_seconds: int = TRIM_SECONDS) -> DataFrame:
    """Report windows ``start,end`` in local time, trimmed at both ends and converted to UTC.

    Windows shorter than twice the trim invert (``report_start > report_end``);
    they are kept so the report still shows them, and they match no point.
    """
    return _parse_windows(window_lines, zone, trim_seconds).filter(F.col("_reason").isNull()).select(
        "range_file", F.col("line_no").cast("int").alias("line_no"),
        "start_local", "end_local", "report_start", "report_end", "start_utc", "end_utc",
    )


def window_rejects(window_lines: DataFrame) -> DataFrame:
    """Range lines that do not parse, with the reason."""
    return _rejects(_parse_windows(window_lines, DEFAULT_ZONE, TRIM_SECONDS), "window_lines", F.col("range_file"))


# --------------------------------------------------------------------------- selections

def _parse_selections(selection_lines: DataFrame, prefix: str) -> DataFrame:
    df = _counted(selection_lines)
    metric = F.replace(F.col("_text"), F.lit(" "), F.lit(""))
    agg = agg_from_file(F.col("list_file"))
    df = df.select(
        "list_file", F.col("line_no").cast("int").alias("line_no"), "line",
        agg.alias("agg"), metric.alias("metric"),
    )
    df = df.withColumn("is_pattern", F.col("metric").contains("\\w*"))
    df = df.withColumn("label", column_label(F.col("agg"), F.col("metric"), prefix))
    supported = F.col("agg").isin(*SUPPORTED_AGGREGATES)
    first_in_file = F.row_number().over(
        Window.partitionBy("list_file", "metric").orderBy("line_no"))
    df = df.withColumn("_repeat", supported & (first_in_file > 1))
    # Among lines that survive the first two checks, the earliest label wins.
    label_rank = F.row_number().over(
        Window.partitionBy("label", "_keep").orderBy("list_file", "line_no"))
    df = df.withColumn("_keep", supported & ~F.col("_repeat"))
    df = df.withColumn("_label_rank", label_rank)
    reason = (
        F.when(~supported, F.concat(F.lit("unsupported aggregate '"), F.col("agg"), F.lit("'")))
        .when(F.col("_repeat"), F.lit("metric repeated in its list"))
        .when(F.col("_label_rank") > 1, F.lit("label already produced by an earlier line"))
    )
    return df.withColumn("_reason", reason)


def load_selections(selection_lines: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Metric selections from ``<agg>_metric_list.txt`` lines.

    Blanks inside a name are removed; a line containing ``\\w*`` is a pattern.
    Repeats within a file keep the first line and a label made by an earlier
    line (files by path, then line) is rejected, so labels are unique.
    """
    return _parse_selections(selection_lines, prefix).filter(F.col("_reason").isNull()).select(
        "list_file", "line_no", "agg", "metric", "is_pattern", "label")


def selection_rejects(selection_lines: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Metric list lines rejected for an unsupported aggregate, a repeat or a label collision."""
    return _rejects(_parse_selections(selection_lines, prefix), "selection_lines", F.col("list_file"))


def pattern_regex(metric):
    """Regular expression of a pattern line: a written ``\\\\`` stands for one backslash."""
    return F.replace(metric, F.lit("\\\\"), F.lit("\\"))


# --------------------------------------------------------------------------- transformations

def _parse_transforms(transform_lines: DataFrame) -> DataFrame:
    files = transform_lines.filter(
        basename(F.col("file_name")).startswith("t") & F.col("file_name").endswith(".txt"))
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "\r\\z", ""), "^[ \t]+|[ \t]+\\z", "")
    per_file = files.groupBy("transform_dir", "file_name").agg(
        F.sort_array(F.collect_list(F.struct(F.col("line_no").cast("int").alias("n"), text.alias("t")))).alias("lines"))
    header = F.filter(F.col("lines"), lambda x: x["n"] == 1)
    head = F.get(header, 0)["t"]
    inputs = F.transform(F.filter(F.col("lines"), lambda x: (x["n"] > 1) & (x["t"] != "")), lambda x: x["t"])
    parts = F.split(head, ":", -1)
    op = F.get(parts, 0)
    name = F.get(parts, 1)
    reason = (
        F.when(head.isNull(), F.lit("no first line"))
        .when(F.size(parts) != 2, F.lit("first line is not 'op:name'"))
        .when(~op.isin(*TRANSFORM_OPS), F.concat(F.lit("unknown operation '"), op, F.lit("'")))
        .when(name == "", F.lit("empty output name"))
        .when(F.size(inputs) == 0, F.lit("no input columns"))
    )
    return per_file.select(
        "transform_dir", "file_name", "lines",
        op.alias("op"), F.concat(op, F.lit("."), name).alias("output_column"),
        inputs.alias("inputs"), reason.alias("_reason"))


def load_transforms(transform_lines: DataFrame) -> DataFrame:
    """Derive steps: one per ``t*.txt`` file, ordered by file name within its folder.

    Line 1 is ``op:name`` (op ``sum`` or ``avg``); the other non-empty lines
    name the input columns, in order and with repeats.
    """
    good = _parse_transforms(transform_lines).filter(F.col("_reason").isNull())
    step = F.row_number().over(Window.partitionBy("transform_dir").orderBy("file_name"))
    return good.select(
        "transform_dir", "file_name", step.cast("int").alias("step"), "op", "output_column", "inputs")


def transform_rejects(transform_lines: DataFrame) -> DataFrame:
    """Every line of each transformation file that does not parse."""
    bad = _parse_transforms(transform_lines).filter(F.col("_reason").isNotNull()).select(
        "transform_dir", "file_name", "_reason")
    lines = transform_lines.join(bad, ["transform_dir", "file_name"])
    return lines.select(
        F.lit("transform_lines").alias("source"),
        F.concat(F.col("transform_dir"), F.lit("/"), F.col("file_name")).alias("file"),
        F.col("line_no").cast("int").alias("line_no"), "line", F.col("_reason").alias("reason"))


def control_quarantine(target_lines: DataFrame, window_lines: DataFrame,
                       selection_lines: DataFrame, transform_lines: DataFrame) -> DataFrame:
    """All rejected control lines of the four kinds, for review."""
    parts = [
        target_rejects(target_lines),
        window_rejects(window_lines),
        selection_rejects(selection_lines),
        transform_rejects(transform_lines),
    ]
    return reduce(DataFrame.unionByName, parts)
