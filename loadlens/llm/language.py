"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter run is the product of its letters'
vectors, each rotated by its place, so that order counts. A text is the sum of its runs, a language
the sum of its texts scaled to equal length, and a text gets the language whose vector has the
largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from loadlens.llm.learning import hashed_share, in_fold
from loadlens.llm.texts import text_array, text_slices
from loadlens.sources.tables import read_table

DIMENSIONS = 1024
RUN = 3
SYMBOLS = 64
UNKNOWN = "und"

#: About so many labelled texts are learned from, chosen evenly over the table.
LEARN_ROWS = 20_000

_SCALE = 1_000_000


@lru_cache(maxsize=1)
def symbols() -> np.ndarray:
    """Symbol of every code point: 0 for all but letters, else one of SYMBOLS - 1."""
    return np.array([1 + c % (SYMBOLS - 1) if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint8)


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """One random vector per symbol and place in a run, already rotated by the place."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), size=(SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(vectors, k, axis=1) for k in range(RUN)])


def text_vectors(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """First row, last row (exclusive) and the texts' vectors. Texts without a letter have all zeros.

    Case is folded, and everything between two letters counts as one blank, as do a text's ends.
    """
    blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.binary_join_element_wise(blank, pc.utf8_lower(text_array(column)), blank, nothing)
    for row, end, data, offsets in text_slices(texts):
        marks = symbols()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)]
        begins = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
        kept = marks > 0
        kept[1:] |= marks[:-1] > 0
        kept[begins[:-1]] = True
        begins = np.r_[0, np.cumsum(kept)][begins]
        marks = marks[kept].astype(np.int32)
        runs = (marks[:-2] * SYMBOLS + marks[1:-1]) * SYMBOLS + marks[2:]
        text = np.repeat(np.arange(end - row), np.diff(begins))[: len(runs)]
        whole = text == np.repeat(np.arange(end - row), np.diff(begins))[RUN - 1 :]
        present = np.flatnonzero(np.bincount(runs[whole], minlength=1))
        place = np.zeros(SYMBOLS**RUN, dtype=np.int64)
        place[present] = np.arange(len(present))
        counts = np.bincount(text[whole] * len(present) + place[runs[whole]], minlength=(end - row) * len(present))
        first, second, third = letter_vectors()
        bound = first[present // SYMBOLS**2] * second[present // SYMBOLS % SYMBOLS] * third[present % SYMBOLS]
        yield row, end, counts.reshape(end - row, len(present)).astype(np.float32) @ bound.astype(np.float32)


def learn_profiles(docs: DataFrame, most_rows: int = LEARN_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their unit vectors, from the text and non-null lang of ``docs``."""
    labelled = docs.where(F.col("lang").isNotNull())
    sample = hashed_share(labelled, most_rows)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for row, end, vectors in text_vectors(batch.column("text")):
                norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                whole = np.rint(_SCALE * vectors / np.maximum(norms, 1e-9)).astype(np.int64)
                for lang in set(langs[row:end]):
                    sums[lang] = sums.get(lang, 0) + whole[langs[row:end] == lang].sum(axis=0)
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(vector)],
                ["lang", "place", "value"])

    sums = (sample.select(F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(bundle, "lang string, place int, value bigint")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("vector"))
            .orderBy("lang").collect())
    profiles = np.array([r.vector for r in sums], dtype=np.float64).reshape(-1, DIMENSIONS)
    return [r.lang for r in sums], profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def identify(docs: DataFrame, languages: list[str], profiles: np.ndarray) -> DataFrame:
    """Language of every text: doc_id, lang_pred, score (the cosine, at least 0), one row per row of ``docs``.

    Texts that are null or have no letter, and all texts if no language was learned, get UNKNOWN with
    score 0. Equal cosines go to the language that comes first by name. Repeated rows are each
    reported, and only the text is looked at.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((np.array([*languages, UNKNOWN], dtype=object), profiles))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known = shipped.value
        for batch in batches:
            for row, end, vectors in text_vectors(batch.column("text")):
                norms = np.linalg.norm(vectors, axis=1)
                best, score = np.full(end - row, len(names) - 1), np.zeros(end - row)
                if len(known):
                    cosines = vectors.astype(np.float64) @ known.T / np.maximum(norms, 1e-9)[:, None]
                    best = np.where(norms > 0, cosines.argmax(axis=1), best)
                    score = np.where(norms > 0, cosines.max(axis=1).clip(0, 1).round(9), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(names[best], pa.string()),
                     pa.array(score.astype(np.float64))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from those outside the held-out quarter of ``documents``."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    found = identify(docs, *learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
