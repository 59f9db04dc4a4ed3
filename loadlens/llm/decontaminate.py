"""Benchmark passages in a corpus, found by winnowing.

Hashes of a few consecutive words (k-grams) are too many to join. Winnowing keeps only the smallest
of each run of neighbouring k-grams. A passage of ``WINDOW_WORDS`` words holds a whole such run, so a
copy keeps the same k-gram as its original and no passage of that length is missed.

Kept document k-grams are tested in their task against a bit table of the benchmark's, whose size has
a bound. Around each hit the windows are extended to full length, and only those windows are joined
with the benchmark's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loadlens.llm.columns import free_prefix
from loadlens.llm.texts import ALPHANUMERIC, Words, ngrams, word_slices
from loadlens.operators.dims import reliable_checkpoint
from loadlens.sources.tables import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5

#: Bits of the table that documents are tested against: 16 for each benchmark k-gram within these
#: bounds. Beyond the upper one (16 MB) more windows reach the join, with the same result.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 27


def winnow(grams: np.ndarray, run: int) -> np.ndarray:
    """Marks every k-gram that is the smallest of some ``run`` consecutive ones."""
    kept = np.zeros(len(grams), dtype=bool)
    if len(grams) < run:
        return kept
    smallest = np.lib.stride_tricks.sliding_window_view(grams, run).min(axis=1)
    for k in range(run):
        kept[k : k + len(smallest)] |= grams[k : k + len(smallest)] == smallest
    return kept


def _starts_within(words: Words, n: int) -> np.ndarray:
    """Marks the words at which a run of ``n`` words of one text begins."""
    inside = np.zeros(len(words.hashes) + 1, dtype=np.int32)
    counts = words.counts()
    long = counts >= n
    np.add.at(inside, words.first[:-1][long], 1)
    np.add.at(inside, words.first[1:][long] - n + 1, -1)
    return np.cumsum(inside[:-1]) > 0


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each item's distinct windows: item_id (as text), window hash, words in the window, k-grams kept in it.

    An item of fewer words than ``window`` is one window, with itself as the k-gram.
    """
    gram = min(GRAM_WORDS, window)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("item_id").to_pylist()
            rows = []
            for row, end, words in word_slices(batch.column("text"), ALPHANUMERIC):
                for i in range(row, end):
                    own = words.hashes[words.first[i - row] : words.first[i - row + 1]]
                    if not len(own):
                        continue
                    if len(own) < window:
                        key = ngrams(own, len(own)).view(np.int64).tolist()
                        rows.append((ids[i], key[0], len(own), key))
                        continue
                    grams, seen = ngrams(own, gram), set()
                    kept = winnow(grams, window - gram + 1)
                    for start, key in enumerate(ngrams(own, window).view(np.int64).tolist()):
                        if key not in seen:
                            seen.add(key)
                            near = slice(start, start + window - gram + 1)
                            rows.append((ids[i], key, window, grams[near][kept[near]].view(np.int64).tolist()))
            if rows:
                kinds = (pa.string(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["item_id", "window", "n_words", "grams"])

    return benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        windows, "item_id string, window bigint, n_words int, grams array<bigint>")


def gram_bits(windows: DataFrame) -> tuple[list[int], np.ndarray]:
    """Lengths of the short items, and a bit table of all benchmark k-grams (short items count as one)."""
    grams = windows.select("n_words", F.explode("grams").alias("gram"))
    lengths = [r.n_words for r in windows.where(F.col("n_words") < WINDOW_WORDS).select("n_words").distinct().collect()]
    n_grams = grams.agg(F.approx_count_distinct("gram")).first()[0]
    size = min(MOST_BITS, max(LEAST_BITS, 1 << int(16 * n_grams).bit_length()))
    slot = F.col("gram").bitwiseAND(size - 1)
    octets = grams.groupBy(F.shiftright(slot, 3).alias("octet")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast((gram & {size - 1}) & 7 as int))")).alias("bits")).toPandas()
    table = np.zeros(size // 8, dtype=np.uint8)
    table[octets["octet"].to_numpy(np.int64)] = octets["bits"].to_numpy(np.uint8)
    return sorted(lengths), table


def _in_table(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slot = (grams & np.uint64(8 * len(table) - 1)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def document_windows(docs: DataFrame, lengths: list[int], table: np.ndarray, *more: str) -> DataFrame:
    """All rows of ``docs`` as doc_id, ``more``, n_words and their windows that may be in the benchmark."""
    shipped = docs.sparkSession.sparkContext.broadcast(table)
    run = WINDOW_WORDS - GRAM_WORDS + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shipped.value
        for batch in batches:
            for row, end, words in word_slices(batch.column("text"), ALPHANUMERIC):
                found = []
                for n in lengths:
                    keys = ngrams(words.hashes, n)
                    at = np.flatnonzero(_in_table(bits, keys) & _starts_within(words, n)[: len(keys)])
                    found.append((at, np.full(len(at), n), keys[at]))
                grams = ngrams(words.hashes, GRAM_WORDS)
                hit = np.flatnonzero(winnow(grams, run))
                hit = hit[_in_table(bits, grams[hit])]
                around = np.zeros(len(words.hashes) + run, dtype=bool)
                for k in range(run):
                    around[hit + k] = True
                keys = ngrams(words.hashes, WINDOW_WORDS)
                at = np.flatnonzero(around[run - 1 :][: len(keys)] & _starts_within(words, WINDOW_WORDS)[: len(keys)])
                found.append((at, np.full(len(at), WINDOW_WORDS), keys[at]))
                at, sizes, keys = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(at, kind="stable")
                at, sizes, keys = at[order], sizes[order], keys[order]
                cuts = np.searchsorted(at, words.first).astype(np.int32)
                start = at - np.repeat(words.first[:-1], np.diff(cuts))
                entries = pa.StructArray.from_arrays(
                    [pa.array(start.astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(keys.view(np.int64))],
                    ["start", "n", "window"])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, end - row) for c in kept), pa.array(words.counts()),
                     pa.ListArray.from_arrays(pa.array(cuts), entries)], [*kept, "n_words", "windows"])

    kept = ["doc_id", *more]
    columns = [F.col(c).cast("bigint").alias(c) for c in kept]
    return docs.select(*columns, F.col("text").cast("string").alias("text")).mapInArrow(
        windows, "".join(f"{c} bigint, " for c in kept) + "n_words bigint, windows array<struct<start:int,n:int,window:bigint>>")


def covered_words(spans: Column) -> Column:
    """Words that an array of (start, end) structs covers, overlaps counted once."""
    nothing = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(F.array_sort(spans), nothing, lambda a, s: F.struct(
        F.greatest(a["upto"], s["end"]).alias("upto"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n")), lambda a: a["n"])


def find_passages(docs: DataFrame, benchmark: DataFrame, *more: str) -> DataFrame:
    """Benchmark passages of every document, one row per row of ``docs``.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a benchmark window), spans (those
    windows' start and end words) and items (sorted ids, as text, of the items with such a window).
    Null and empty texts have no words and no hits, null item ids are left out of ``items``, repeated
    rows are each reported, and an empty benchmark hits nothing. Of further columns those named in
    ``more``, which hold whole numbers, are returned.
    """
    items = reliable_checkpoint(benchmark_windows(benchmark))
    found = reliable_checkpoint(document_windows(docs, *gram_bits(items), *more).withColumn("row", F.monotonically_increasing_id()))
    candidates = found.select("row", F.explode("windows").alias("w")).select("row", "w.*")
    known = items.groupBy("window", F.col("n_words").alias("n")).agg(F.collect_set("item_id").alias("item_ids"))
    hits = (candidates.join(known, ["window", "n"]).groupBy("row").agg(
        F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items")))
    return found.drop("windows").join(hits, "row", "left").select(
        "doc_id", *more, "n_words", F.coalesce(covered_words("spans"), F.lit(0)).alias("n_hit"),
        F.coalesce(F.array_sort("spans"), F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage. Repeated ids go only with their own text."""
    own = free_prefix(docs)
    hashed = docs.withColumn(f"{own}text", F.xxhash64(F.col("text").cast("string")))
    found = find_passages(hashed, benchmark, f"{own}text").where("n_hit > 0").select("doc_id", f"{own}text").distinct().toDF(
        f"{own}id", f"{own}hash")
    same = F.col("doc_id").eqNullSafe(F.col(f"{own}id")) & (F.col(f"{own}text") == F.col(f"{own}hash"))
    return hashed.join(found, same, "left_anti").select(*docs.columns)


def flag_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of ``documents`` with how much of it stands in ``benchmark``, and a digest of the items."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
