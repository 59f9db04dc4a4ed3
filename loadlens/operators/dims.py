"""Lineage cuts and report grids.

Dimension tables (targets, windows, selections, hosts) come from control files
and are small beside the points. Where points join them, they are broadcast, so
that no join shuffles points. Among each other they are joined as Spark sees fit.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that one is
    always used. Only a local-mode session without the setting gets a fresh
    temporary folder, because there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadlens-ckpt-"))
        return
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def every_combination(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` with every row of ``right``: the cells of a report, which exist with or without data."""
    return left.crossJoin(right)
