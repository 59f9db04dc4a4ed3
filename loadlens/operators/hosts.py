"""Matching inventory targets to the host tags that report.

A target's host part is a regular expression over the whole host tag. Instead
of running every pattern on every point, the patterns run once against the
distinct host tags (a table the size of the fleet), and the points then join
the resulting host map on exact keys. The map goes to the points: shuffled by
host, all points of a busy host would meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def full_match(text: Column, pattern: Column) -> Column:
    """The whole of ``text`` matches ``pattern``; alternatives are anchored too."""
    return F.regexp_like(text, F.concat(F.lit("^(?:"), pattern, F.lit(")\\z")))


def restrict_to_sources(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep points of the inventory's endpoints and databases."""
    return points.join(F.broadcast(targets.select("endpoint", "database").distinct()), ["endpoint", "database"], "left_semi")


def host_catalogue(points: DataFrame) -> DataFrame:
    """Distinct non-NULL host tags per endpoint and database, with their row counts."""
    return (points.filter(F.col("host").isNotNull())
            .groupBy("endpoint", "database", "host")
            .agg(F.count(F.lit(1)).alias("n_points")))


def match_hosts(targets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every (target, host) pair whose host tag fully matches the target's pattern.

    Both sides are small: the inventory and the distinct hosts. The join is on
    endpoint and database with the pattern as the residual condition.
    """
    t = targets.alias("t")
    c = catalogue.alias("c")
    cond = (
        (F.col("t.endpoint") == F.col("c.endpoint"))
        & (F.col("t.database") == F.col("c.database"))
        & full_match(F.col("c.host"), F.col("t.host_pattern"))
    )
    return t.join(c, cond).select("t.*", F.col("c.host"), F.col("c.n_points"))


def resolve_targets(targets: DataFrame, points: DataFrame) -> DataFrame:
    """Which host tags each target matches and how many raw rows each has.

    A target matching no host keeps one row with NULL host and count.
    """
    catalogue = host_catalogue(restrict_to_sources(points, targets))
    t = targets.alias("t")
    c = catalogue.alias("c")
    cond = (
        (F.col("t.endpoint") == F.col("c.endpoint"))
        & (F.col("t.database") == F.col("c.database"))
        & full_match(F.col("c.host"), F.col("t.host_pattern"))
    )
    return t.join(c, cond, "left").select(
        F.col("t.conf_file").alias("conf_file"), F.col("t.line_no").alias("line_no"),
        F.col("t.host_pattern").alias("host_pattern"), F.col("t.alias").alias("alias"),
        F.col("c.host").alias("host"), F.col("c.n_points").cast("bigint").alias("n_points"))
