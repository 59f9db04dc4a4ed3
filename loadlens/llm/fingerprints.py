"""Short fingerprints of texts that show how alike two texts are.

One-permutation minhash: every run of words is hashed once, the hash's upper bits name one of BINS
bins and each bin keeps its least hash. An empty bin takes the value of another, tried in a fixed
order that all texts share (optimal densification). Only the low BITS bits of each bin are stored.
Unequal bins agree in these by chance, and the likeness is corrected for that.

All of it is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loadlens.llm.columns import bind
from loadlens.sources.tables import read_table

WORDS = 5
BINS = 256
BITS = 4
#: Bins that an empty one tries in its own order, before all hashes are drawn from anew.
TRIES = 24

#: Texts per range of ids in which neighbours are found, and the most such ranges.
RANGE_ROWS, MOST_RANGES = 2_000, 100_000


def text_hashes(text: Column) -> Column:
    """Non-negative hashes of all runs of WORDS words of a text, lower-cased; of the whole text if it has fewer."""
    def runs(hashes: Column) -> Column:
        n = F.size(hashes) - WORDS + 1
        parts = F.arrays_zip(*[F.slice(hashes, k + 1, n).alias(f"h{k}") for k in range(WORDS)])
        return F.when(n > 0, F.transform(parts, lambda p: F.shiftrightunsigned(F.xxhash64(p), 1))).otherwise(
            F.array(F.shiftrightunsigned(F.xxhash64(hashes), 1)))

    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")
    return bind(F.transform(words, lambda w: F.xxhash64(w)), runs)


def fingerprint(text: Column) -> Column:
    """BINS hexadecimal digits, the low BITS bits of every bin. Equal texts have equal ones.

    The largest possible hash of every bin joins the text's. It is the least only of an empty bin.
    """
    shift = 63 - (BINS - 1).bit_length()
    last = [((k + 1) << shift) - 1 for k in range(BINS)]
    is_last = lambda h: h.bitwiseAND((1 << shift) - 1) == (1 << shift) - 1

    def least(ordered: Column) -> Column:
        return F.filter(ordered, lambda h, i: (i == 0) | (F.shiftright(h, shift) != F.shiftright(F.get(ordered, i - 1), shift)))

    def filled(bins: Column) -> Column:
        def from_others(k: Column, own: Column) -> Column:
            tried = F.transform(F.sequence(F.lit(1), F.lit(TRIES)), lambda t: F.get(bins, F.pmod(F.xxhash64(k, t), F.lit(BINS)).cast("int")))
            # In texts with few runs most tries fail. Hashed anew with the bin, a run neither stands in for all bins nor agrees with another by chance in all.
            anew = F.array_min(F.transform(own, lambda h: F.xxhash64(k, h)))
            return F.coalesce(F.get(F.filter(tried, lambda h: ~is_last(h)), F.lit(0)), anew)
        return bind(F.filter(bins, lambda h: ~is_last(h)), lambda own: F.transform(
            bins, lambda h, k: F.when(is_last(h), from_others(k, own)).otherwise(h)))

    ordered = F.sort_array(F.concat(text_hashes(text), F.array(*map(F.lit, last))))
    digits = F.transform(bind(bind(ordered, least), filled), lambda h: F.hex(h.bitwiseAND((1 << BITS) - 1)))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs that two texts have in common, from their fingerprints (0 to 1)."""
    same = F.aggregate(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def beside_next(docs: DataFrame, values: list[str]) -> DataFrame:
    """Put next to every text the ``values`` of the next document, by falling id; the first follows the last.

    Documents are dealt into ranges of ids, so that texts are shuffled once and no task sees them all.
    Each range also gets a copy of the document that follows its last one. Ranges are equally wide and
    at most MOST_RANGES, which bounds the table that is broadcast. Null ids come last, and equal ids
    are ordered by a hash of the text.
    """
    size = docs.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    low, high = size[1] or 0, size[2] or 0
    n_ranges = max(1, min(MOST_RANGES, size[0] // RANGE_ROWS))
    width = float((high - low) // n_ranges + 1)
    # Divided first, since the distance of two ids may be more than a long integer holds.
    place = F.coalesce(F.floor(F.col("doc_id") / width) - math.floor(low / width), F.lit(-1)).cast("int")
    keyed = docs.withColumn("_range", place).withColumn("_tie", F.xxhash64("text"))
    first = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))), "_tie")
    tops = keyed.groupBy("_range").agg(F.max(first).alias("_top"))
    ranges = Window.orderBy("_range")
    everywhere = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select("_range", "_top", F.coalesce(F.lead("_range").over(ranges), F.min("_range").over(everywhere)).alias("_above"))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    above = F.struct(F.col("_above").alias("range"), F.lit(True).alias("guest"))
    dealt = keyed.join(F.broadcast(tops), "_range").withColumn(
        "_deal", F.explode(F.when(first == F.col("_top"), F.array(own, above)).otherwise(F.array(own))))
    order = Window.partitionBy("_deal.range").orderBy("_deal.guest", F.desc_nulls_last("doc_id"), F.desc("_tie"))
    return (dealt.select("*", *[F.lead(v).over(order).alias(f"next_{v}") for v in values])
            .where(~F.col("_deal.guest")).select(*docs.columns, *[f"next_{v}" for v in values]))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they make texts look.

    The edited text has its last half (rounded down) replaced by as many code points, or all, from the
    start of the next document. Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited and near_next, one row per row of ``docs``. Null texts are empty ones, and an empty text
    has the fingerprint of an empty word. A single document is its own next. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    return (beside_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
            .select("doc_id", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited_text"), "fingerprint", "next_fingerprint")
            .withColumn("edited_fingerprint", fingerprint(F.col("edited_text")))
            .select("doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document of ``documents`` and of its edited text, with their likeness."""
    found = compare_with_next(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
