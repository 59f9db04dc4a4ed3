"""Text quality scores from a linear model on n-gram indicators scaled by naive Bayes.

Each n-gram that a text has counts once, with the weight log(share in good texts / share in bad
texts). A hinge-loss linear model over these values is fitted by dual coordinate descent, and its
margins are turned into chances on texts that the fit did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from loadlens.llm.learning import calibrate, in_fold, label_share, labelled_texts, logistic, shift_to_share
from loadlens.llm.texts import NOT_BLANK, Words, text_array, text_slices
from loadlens.sources.tables import read_table

#: Three-byte runs are hashed to so many indicators. The n-grams of one word said n times follow,
#: whatever the word, one indicator for each of these n.
BYTE_GRAMS = 1 << 16
REPEATS = range(3, 27)
FEATURES = BYTE_GRAMS + len(REPEATS)

#: About so many labelled texts are learned from, half of each label.
LEARN_ROWS = 6_000

THRESHOLD = 0.3


def indicators(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and indicator vector of every text of a column."""
    repeats = np.array(REPEATS)
    for row, _, data, offsets in text_slices(text_array(column)):
        plain = np.where((data >= 0x30) & (data <= 0x39), 0x30, data).astype(np.uint32)
        grams = (plain[:-2] * 0x9E3779B1 + plain[1:-1] * 0x85EBCA77 + plain[2:] * 0xC2B2AE3D).astype(np.uint32) >> 16
        words = Words(data, offsets, NOT_BLANK)
        for i in range(len(offsets) - 1):
            has = np.zeros(FEATURES, dtype=bool)
            has[grams[offsets[i] : max(offsets[i], offsets[i + 1] - 2)]] = True
            own = words.hashes[words.first[i] : words.first[i + 1]]
            changes = np.flatnonzero(own[1:] != own[:-1]) + 1
            longest = int(np.diff(np.r_[0, changes, len(own)]).max())
            has[BYTE_GRAMS:] = longest >= repeats
            yield row + i, has


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int,
                            cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of the linear model with least hinge loss plus squared length, for sparse unit-length rows."""
    weights, duals = np.zeros(size), np.zeros(len(rows))
    draw = np.random.default_rng(5)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            at, values = rows[i]
            if not len(at):
                continue
            slope = signs[i] * (weights[at] @ values) - 1
            new = min(max(duals[i] - slope / float(values @ values), 0.0), cost)
            if new != duals[i]:
                weights[at] += (new - duals[i]) * signs[i] * values
                duals[i] = new
    return weights


class QualityModel(NamedTuple):
    """Per indicator its share of the margin and its squared length; offset and calibration of the margin."""

    parts: np.ndarray
    offset: float
    slope: float
    shift: float

    def score(self, has: np.ndarray) -> float:
        total, length = self.parts @ has.astype(np.float32)
        return float(logistic(self.slope * (total / max(length, 1e-9) ** 0.5 + self.offset) + self.shift))


def fit(features: list[np.ndarray], labels: np.ndarray, share: float) -> QualityModel:
    """Fit on four fifths of the sample and calibrate on the rest; ``share`` is that of label 1 in the corpus."""
    last = np.arange(len(labels)) % 5 == 4
    shares = []
    for value in (1, 0):
        own = [at for at, y, out in zip(features, labels, last, strict=True) if y == value and not out]
        seen = np.bincount(np.concatenate([np.zeros(0, np.int64), *own]).astype(np.int64), minlength=FEATURES) + 1.0
        shares.append(seen / seen.sum())
    ratio = np.r_[np.log(shares[0] / shares[1]), 1.0]
    rows = []
    for at in features:
        values = ratio[at]
        rows.append((np.r_[at, FEATURES].astype(np.int64), np.r_[values / max(float(values @ values), 1e-9) ** 0.5, 1.0]))
    learned = np.flatnonzero(~last)
    weights = dual_coordinate_descent([rows[i] for i in learned], np.where(labels[learned] == 1, 1, -1), FEATURES + 1)
    margins = np.array([weights[at] @ values for at, values in rows])
    slope, shift = calibrate(margins[last], labels[last])
    parts = np.stack([weights[:FEATURES] * ratio[:FEATURES], ratio[:FEATURES] ** 2]).astype(np.float32)
    return QualityModel(parts, float(weights[FEATURES]), slope, shift + shift_to_share(labels, share))


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = LEARN_ROWS) -> QualityModel:
    """Learn ``labels.quality`` from the texts of the labelled documents (a bounded sample)."""
    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(has).astype(np.int32) for _, has in indicators(batch.column("text"))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column("label")], ["has", "label"])

    sample = labelled_texts(docs, labels, "quality", most_rows).mapInArrow(sparse, "has array<int>, label int").toPandas()
    features = [np.asarray(has, dtype=np.int64) for has in sample["has"]]
    order = sorted(range(len(features)), key=lambda i: (len(features[i]), features[i].tobytes()))
    return fit([features[i] for i in order], sample["label"].to_numpy(np.int64)[order], label_share(labels, "quality"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Chance of good quality for every text: doc_id and score (0 to 1), one row per row of ``docs``.

    Null and empty texts have no indicators and get the score of the model's offset. A model learned
    without labels scores all texts alike. Repeated rows are each scored, and only the text is looked at.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shipped.value.score(has) for _, has in indicators(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(score, "doc_id bigint, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from the labels outside the held-out fifth."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    model = learn(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
