"""The point table: raw collector rows and their landed, de-duplicated form.

The collector may send a point more than once (retries) and may send a
corrected value for the same series and instant later. The monitoring
database keeps the last arrival, so the landed table keeps, per
(endpoint, database, measurement, host, ts), the row with the latest
``received_at`` and, on a tie, the larger value (NULL lowest).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from loadlens.functions import floor_to_seconds

POINT_KEY = ["endpoint", "database", "measurement", "host", "ts"]
POINT_COLUMNS = POINT_KEY + ["value", "received_at"]

#: Points that one task lands. A task sorts them in memory, so more points make more tasks, not larger ones.
POINTS_PER_TASK = 500_000


def tasks_for(points: DataFrame) -> int:
    """How many tasks a shuffle of ``points`` is dealt to. Counting a whole Parquet table reads only its footers."""
    return max(points.sparkSession.sparkContext.defaultParallelism, math.ceil(points.count() / POINTS_PER_TASK))


def land_points(raw: DataFrame, tasks: int | None = None, bucket_seconds: int | None = None) -> DataFrame:
    """One current row per series and instant, with its UTC ``day``.

    The rows are shuffled once, to ``tasks`` tasks if given. An hour of a series goes to one task, so
    statistics of a window are nearly complete before they are shuffled, and a busy host still spreads
    over its hours and measurements. With ``bucket_seconds``, all hosts' rows of a measurement and bucket
    go to one task instead, and the bucket's start is kept as ``bucket_utc``. One sort then brings the
    current row of each key to its front. Filters on key columns may be applied to ``raw`` first; they
    commute with this step and cut the shuffle to the rows a query needs.
    """
    together = ["measurement", "bucket_utc"] if bucket_seconds else [*POINT_KEY[:-1], "_hour"]
    rows = raw.select(*POINT_COLUMNS, floor_to_seconds(F.col("ts"), bucket_seconds or 3600).alias(together[-1]))
    dealt = rows.repartition(tasks, *together) if tasks else rows.repartition(*together)
    # Times differ most, so comparing them first makes the sort cheap.
    newest = Window.partitionBy(*reversed(POINT_KEY), together[-1]).orderBy(F.desc_nulls_last("received_at"), F.desc_nulls_last("value"))
    current = dealt.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place", "_hour")
    return current.withColumn("day", F.to_date("ts"))


def write_landed(landed: DataFrame, path: str) -> None:
    """Write the landed table partitioned by day; a rerun replaces it."""
    landed.write.mode("overwrite").partitionBy("day").parquet(path)
