"""Folds, bounded training samples and score calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves ``fold`` when divided by ``folds``; False for null."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def hashed_share(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows spread evenly over ``df``, or all if it has no more."""
    there = df.count()
    return df if there <= rows else df.where(F.rand(seed=11) < rows / there)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """Text and label (0 or 1) of about ``most_rows`` documents at most, half of them of each label if there are enough.

    Only ids and labels are counted and sampled; the texts join the bounded sample.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col("label") == value, min(1.0, most_rows / 2 / n)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(draw < share)
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(
        F.broadcast(sample), "doc_id").select("text", "label")


def calibrate(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of label 1 (Platt's method)."""
    ones, zeros = float((labels == 1).sum()), float((labels == 0).sum())
    if not ones or not zeros:
        return 0.0, float(np.log((ones + 1) / (zeros + 1)))
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    spread = max(float(np.std(margins)), 1e-9)
    inputs = np.stack([margins / spread, np.ones(len(margins))], axis=1)
    weights = np.zeros(2)
    for _ in range(rounds):
        chance = logistic(inputs @ weights)
        slope = inputs.T @ (chance - target) + 1e-3 * weights
        curve = (inputs * (chance * (1 - chance) + 1e-9)[:, None]).T @ inputs + 1e-3 * np.eye(2)
        weights -= np.linalg.solve(curve, slope)
    return float(weights[0] / spread), float(weights[1])


def label_share(labels: DataFrame, label: str) -> float:
    """Share of label 1 among all known labels, never quite 0 or 1."""
    known = labels.where(F.col(label).isin(0, 1)).agg(F.sum(label), F.count("*")).first()
    return ((known[0] or 0) + 1) / (known[1] + 2)


def shift_to_share(sample: np.ndarray, share: float) -> float:
    """What moves the log odds learned from ``sample`` to texts with this share of label 1."""
    sampled = min(max(float(sample.mean()) if len(sample) else 0.5, 1e-3), 1 - 1e-3)
    return float(np.log(share / (1 - share)) - np.log(sampled / (1 - sampled)))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
