"""Control-file queries: parsed targets, windows, selections, steps and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.sources import control
from loadlens.sources.tables import read_table


def load_targets(spark: SparkSession, base: str) -> DataFrame:
    """Parsed host inventory of ``base``."""
    return control.load_targets(read_table(spark, base, "target_lines"))


def load_windows(spark: SparkSession, base: str) -> DataFrame:
    """Parsed report windows of ``base``."""
    return control.load_windows(read_table(spark, base, "window_lines"))


def load_selections(spark: SparkSession, base: str) -> DataFrame:
    """Parsed metric selections of ``base``."""
    return control.load_selections(read_table(spark, base, "selection_lines"))


def load_transforms(spark: SparkSession, base: str) -> DataFrame:
    """Parsed transformation steps of ``base``."""
    return control.load_transforms(read_table(spark, base, "transform_lines"))


def control_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected control line of ``base``."""
    return control.control_quarantine(
        read_table(spark, base, "target_lines"), read_table(spark, base, "window_lines"),
        read_table(spark, base, "selection_lines"), read_table(spark, base, "transform_lines"))
