"""Draws documents that read like a target collection, by importance resampling on hashed n-grams.

Each n-gram falls into one of a fixed number of buckets. A bucket's gain is the logarithm of how much
commoner it is in the target than in the corpus, and a document weighs the mean gain of its n-grams.
Noise drawn from the document's id is added to the weight. Taking the highest sums then samples
without replacement, in proportion to the weights' exponentials.

Inside a task, the n-grams of a block of text are interned in an open-addressed table, so that each
distinct one is hashed to its bucket once, however often it occurs.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loadlens.llm.texts import text_array
from loadlens.operators.dims import reliable_checkpoint
from loadlens.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONGEST, BUCKETS = 1, 10_000
PERCENT, LEAST_WORDS, SEED = 10, 20, 2024

#: Words that are interned together, which bounds a task's memory whatever the texts' lengths.
BLOCK_WORDS = 1 << 17


class Interned:
    """The distinct n-grams of a block in an open-addressed table with linear probing.

    ``slot`` has the table slot of every occurrence; ``count`` and ``bucket`` belong to the slots.
    """

    def __init__(self, grams: list[bytes], buckets: int):
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        grams = np.array([*grams, None], dtype=object)[:-1]
        size = 1 << (2 * len(grams) + 1).bit_length()
        first = np.full(size, -1)
        self.slot = np.empty(len(grams), dtype=np.int64)
        left, at = np.arange(len(grams)), (keys & np.uint64(size - 1)).astype(np.int64)
        while len(left):
            # Of the n-grams that reach a free slot together, one gets it; its copies stay with it, the others go on.
            free = first[at] < 0
            first[at[free]] = left[free]
            holder = first[at]
            same = keys[left] == keys[holder]
            same[same] = grams[left[same]] == grams[holder[same]]
            self.slot[left[same]] = at[same]
            left, at = left[~same], (at[~same] + 1) % size
        self.count = np.bincount(self.slot, minlength=size)
        self.bucket = np.zeros(size, dtype=np.int64)
        used = np.flatnonzero(first >= 0)
        self.bucket[used] = np.fromiter(map(zlib.crc32, grams[first[used]]), np.int64, len(used)) % buckets


def ngram_blocks(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Blocks of all runs of 1 to ``longest`` words: the row of each, its bytes, and new words per row."""
    rows, sizes, grams = [], [], []
    n_words = np.zeros(len(texts), dtype=np.int64)
    for row, text in enumerate(texts):
        words, before = (m[0] for m in WORD.finditer(text.as_py().encode().lower())), []
        while new := list(islice(words, BLOCK_WORDS)):
            block, held = before + new, len(grams)
            for n in range(1, longest + 1):
                own = block[max(0, len(before) - n + 1) :]
                grams += own if n == 1 else map(b" ".join, zip(*(own[k:] for k in range(n))))
            n_words[row] += len(new)
            rows.append(row)
            sizes.append(len(grams) - held)
            before = block[max(0, len(block) - longest + 1) :]
            if len(grams) >= BLOCK_WORDS:
                yield np.repeat(rows, sizes), grams, n_words
                rows, sizes, grams = [], [], []
                n_words = np.zeros(len(texts), dtype=np.int64)
    if grams:
        yield np.repeat(rows, sizes), grams, n_words


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket. Every task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, grams, _ in ngram_blocks(text_array(batch.column("text")), longest):
                table = Interned(grams, buckets)
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, dtype=np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share in the target over that in the corpus."""
    seen, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * seen / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight, the floored mean gain of the n-grams (0 without any)."""
    shipped = docs.sparkSession.sparkContext.broadcast(gains)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = np.zeros((3, batch.num_rows), dtype=np.int64)
            for rows, grams, words in ngram_blocks(text_array(batch.column("text")), longest):
                table = Interned(grams, len(shipped.value))
                np.add.at(total, rows, shipped.value[table.bucket][table.slot])
                n_features += np.bincount(rows, minlength=batch.num_rows)
                n_words += words
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (n_words, n_features, total // np.maximum(1, n_features)))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        add_up, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def noise(seed: int) -> Column:
    """Thousandths of a standard Gumbel value that ``seed`` and doc_id determine."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def in_order(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``place``, counted from 1 in this order. Tasks sort one range each and learn how many rows come before it."""
    spark_id = F.monotonically_increasing_id()  # the task's number, then 33 bits that count its rows
    ranged = reliable_checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", spark_id))
    numbered = ranged.withColumn("_range", F.shiftright("_id", 33))
    sizes = {r["_range"]: r["count"] for r in numbered.groupBy("_range").count().collect()}
    starts = [(k, sum(n for other, n in sizes.items() if other < k)) for k in sizes]
    before = df.sparkSession.createDataFrame(starts, "_range bigint, _before bigint")
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.join(F.broadcast(before), "_range").withColumn("place", place).drop("_range", "_before", "_id")


def draw_like(docs: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, percent: int = PERCENT,
              least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` hundredths of the documents with at least ``least_words`` words, those most like ``target``.

    Returns a row per row of ``docs``: doc_id, n_words, n_features, weight, score (weight and noise) and
    rank, from 1 for the highest score, null if not drawn. Of equal scores the smaller doc_id is first,
    null ids last. Null and empty texts have no n-grams, weigh 0 and are not drawn unless least_words is
    0. Repeated rows are each drawn or not. An empty table gives no rows, and with an empty target only
    the corpus counts. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = reliable_checkpoint(weigh(docs, gains, longest)).withColumn("score", F.col("weight") + noise(seed))
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = in_order(scored, F.desc(enough), F.desc("score"), F.asc_nulls_last("doc_id"))
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of ``documents`` whose words are most like those of ``benchmark``, among all documents."""
    found = draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
