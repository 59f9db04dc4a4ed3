"""Point-store health figures and rollups: landing, quality counts, cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadlens.sources.points import POINT_KEY, land_points
from loadlens.sources.tables import read_table

SOURCE = ["endpoint", "database"]


def point_quality_of(raw: DataFrame, late_minutes: int = 5) -> DataFrame:
    """Daily counts per host of repeated rows, overwritten points, missing values,
    late arrivals and arrivals stamped before their point time.

    Three pre-aggregated levels (whole row, point key, host-day) so a busy host
    is combined in every task before any shuffle.
    """
    late = F.col("received_at") > F.col("ts") + F.make_dt_interval(mins=F.lit(late_minutes))
    ahead = F.col("received_at") < F.col("ts")
    # One shuffle on the point key serves both the whole-row and the key level:
    # grouping by a superset of the partitioning columns needs no new exchange.
    whole = raw.repartition(*POINT_KEY).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_rows"))
    whole = whole.select(
        *POINT_KEY, "_rows",
        (F.col("_rows") * F.col("value").isNull().cast("long")).alias("_null"),
        (F.col("_rows") * late.cast("long")).alias("_late"),
        (F.col("_rows") * ahead.cast("long")).alias("_ahead"))
    keyed = whole.groupBy(*POINT_KEY).agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.sum("_null").alias("_null"), F.sum("_late").alias("_late"), F.sum("_ahead").alias("_ahead"))
    daily = keyed.groupBy(*SOURCE, "host", F.to_date("ts").alias("day")).agg(
        F.sum("_rows").alias("n_rows"), F.sum("_distinct").alias("_distinct"),
        F.count(F.lit(1)).alias("_keys"), F.sum("_null").alias("null_values"),
        F.sum("_late").alias("late_rows"), F.sum("_ahead").alias("ahead_rows"))
    return daily.select(
        *SOURCE, "host", "day", F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("repeat_rows"),
        (F.col("_distinct") - F.col("_keys")).cast("bigint").alias("overwritten_rows"),
        F.col("null_values").cast("bigint").alias("null_values"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.col("ahead_rows").cast("bigint").alias("ahead_rows"))


def series_cardinality_of(raw: DataFrame) -> DataFrame:
    """Distinct (measurement, host) series and rows per endpoint, database and day."""
    per_series = raw.groupBy(*SOURCE, F.to_date("ts").alias("day"), "measurement", "host").agg(
        F.count(F.lit(1)).alias("_rows"))
    return per_series.groupBy(*SOURCE, "day").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("_rows").cast("bigint").alias("n_rows"))


def approx_series_cardinality_of(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the daily series count; sketches merge per task."""
    series = F.struct(F.col("measurement"), F.col("host"))
    return raw.groupBy(*SOURCE, F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct(series, rsd).cast("double").alias("est_series"))


def rollup_minutely_of(raw: DataFrame) -> DataFrame:
    """One-minute count, mean, min and max of every landed series with values."""
    landed = land_points(raw).filter(F.col("value").isNotNull())
    minute = F.window("ts", "1 minute").start
    return landed.groupBy(*SOURCE, "measurement", "host", minute.alias("minute_utc")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def write_rollup(rollup: DataFrame, path: str) -> None:
    """Write the rollup partitioned by UTC day; a rerun replaces it."""
    rollup.withColumn("day", F.to_date("minute_utc")).write.mode("overwrite").partitionBy("day").parquet(path)


def land_points_query(spark: SparkSession, base: str) -> DataFrame:
    """Landed (current) points of ``base``."""
    return land_points(read_table(spark, base, "metric_points"))


def point_quality(spark: SparkSession, base: str) -> DataFrame:
    """Daily data-quality counts per host of ``base``."""
    return point_quality_of(read_table(spark, base, "metric_points").select(*POINT_KEY, "value", "received_at"))


def series_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Distinct series per endpoint, database and day of ``base``."""
    return series_cardinality_of(read_table(spark, base, "metric_points"))


def approx_series_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct series per endpoint, database and day of ``base``."""
    return approx_series_cardinality_of(read_table(spark, base, "metric_points"))


def rollup_minutely(spark: SparkSession, base: str) -> DataFrame:
    """One-minute rollup of every series of ``base``."""
    return rollup_minutely_of(read_table(spark, base, "metric_points"))


# DuckDB statements of the same results over a view named ``metric_points``, used by
# the tests to check the Spark plans.

LAND_POINTS_SQL = """
SELECT endpoint, database, measurement, host, ts, value, received_at, CAST(ts AS DATE) AS day
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY endpoint, database, measurement, host, ts
    ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
  FROM metric_points)
WHERE rn = 1
"""

SERIES_CARDINALITY_SQL = """
SELECT endpoint, database, day, count(*) AS n_series, CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT endpoint, database, CAST(ts AS DATE) AS day, measurement, host, count(*) AS n
      FROM metric_points GROUP BY ALL)
GROUP BY ALL
"""

POINT_QUALITY_SQL = """
WITH whole AS (
  SELECT endpoint, database, measurement, host, ts, value, received_at, count(*) AS n
  FROM metric_points GROUP BY ALL),
keyed AS (
  SELECT endpoint, database, measurement, host, ts, count(*) AS n_distinct, sum(n) AS n_rows
  FROM whole GROUP BY ALL),
day_keys AS (
  SELECT endpoint, database, host, CAST(ts AS DATE) AS day,
         sum(n_rows) AS n_rows, sum(n_distinct) AS n_distinct, count(*) AS n_keys
  FROM keyed GROUP BY ALL),
flags AS (
  SELECT endpoint, database, host, CAST(ts AS DATE) AS day,
         count(*) FILTER (WHERE value IS NULL) AS null_values,
         count(*) FILTER (WHERE received_at > ts + INTERVAL 5 MINUTE) AS late_rows,
         count(*) FILTER (WHERE received_at < ts) AS ahead_rows
  FROM metric_points GROUP BY ALL)
SELECT d.endpoint, d.database, d.host, d.day,
       CAST(d.n_rows AS BIGINT) AS n_rows,
       CAST(d.n_rows - d.n_distinct AS BIGINT) AS repeat_rows,
       CAST(d.n_distinct - d.n_keys AS BIGINT) AS overwritten_rows,
       CAST(f.null_values AS BIGINT) AS null_values,
       CAST(f.late_rows AS BIGINT) AS late_rows,
       CAST(f.ahead_rows AS BIGINT) AS ahead_rows
FROM day_keys d JOIN flags f
  ON d.endpoint = f.endpoint AND d.database = f.database
 AND d.host IS NOT DISTINCT FROM f.host AND d.day = f.day
"""

ROLLUP_MINUTELY_SQL = """
SELECT endpoint, database, measurement, host, date_trunc('minute', ts) AS minute_utc,
       count(*) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM (""" + LAND_POINTS_SQL + """) WHERE value IS NOT NULL
GROUP BY ALL
"""
