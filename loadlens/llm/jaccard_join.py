"""Exact similarity join of texts on the Jaccard distance of their word n-grams.

Jaccard distance obeys the triangle inequality. Documents are dealt to the nearest of a few pivot
documents, which cuts a region into Voronoi cells. A document that stands at most twice the joining
distance farther from another pivot than from its own also enters that pivot's cell, so that every
close pair meets in some cell. Cells are joined the same way until they are small.

Texts about unrelated things are nearly as far apart as texts can be, and no pivot tells them apart.
They are set aside first. Two sets that are close enough share one of their rarest few n-grams, so a
document whose rarest ones stand nowhere else has no partner, and the others form families that share
such an n-gram and whose sketches do not rule out that they are close. Without the sketches, phrases
that two texts share by chance would chain most of a large corpus into one family. Families are joined
by pivots, each in a task, large ones as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loadlens.llm.columns import free_prefix
from loadlens.llm.components import components
from loadlens.llm.texts import NOT_BLANK, mix, ngrams, small_batches, word_slices
from loadlens.operators.dims import reliable_checkpoint
from loadlens.sources.tables import read_table

WORDS, PERCENT = 5, 80

#: A family with more n-grams than this in all its sets is joined as pairs of blocks of about this size.
BLOCK_NGRAMS = 1_000_000
#: Cells of so many documents are compared directly, by tables of so many n-grams.
CELL, COLUMNS = 256, 1 << 14
PIVOTS = 12

#: Bits of a set's sketch.
SKETCH_BITS = 512
#: Sets that share an n-gram are held against each other if no more than so many have it.
PAIRED = 32

#: Bits of the table by which the second reading of the texts picks family members.
MEMBER_BITS = 1 << 26


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct 63-bit n-gram hashes of each text; a shorter text's words form one n-gram."""
    for row, end, words in word_slices(column, NOT_BLANK):
        grams = ngrams(words.hashes, n)
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            own = grams[first : last - n + 1] if last - first >= n else ngrams(words.hashes[first:last], max(1, last - first))
            yield np.unique(own >> np.uint64(1))


def set_key(grams: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([mix(grams).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(grams + np.uint64(1 << 63)))],
                    dtype=np.uint64).tobytes() if len(grams) else b""


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """For each of SKETCH_BITS parts of the hash range whether the set has an odd number of n-grams there.

    Every n-gram that only one of two sets has turns one bit. So the sketches differ in at most as many
    bits as the sets do in n-grams.
    """
    counts = np.bincount((mix(grams) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def may_be_close(a: Column, b: Column, percent: int) -> Column:
    """False only if two sets (structs of n_grams and sketch) have less than ``percent`` hundredths in common."""
    turned = F.aggregate(F.zip_with(a["sketch"], b["sketch"], lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    differ = F.greatest(turned, F.abs(a["n_grams"] - b["n_grams"]))
    return (100 + percent) * differ <= (100 - percent) * (a["n_grams"] + b["n_grams"])


def set_summaries(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_grams, key and sketch of the set, and its lowest hashes.

    ``low`` has all hashes in the lower part of the range, about one and a half times the n-grams that
    decide on partners, and more if a small set has fewer than those there. ``spare`` is the number
    that decide less the number in that part.
    """
    limit = low_limit(percent)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, keys, spare, low, sketches = [], [], [], [], []
            for grams in ngram_sets(batch.column("text"), n):
                decide = len(grams) - -(-percent * len(grams) // 100) + 1 if len(grams) else 0
                inside = int(np.searchsorted(grams, np.uint64(limit)))
                sizes.append(len(grams))
                keys.append(set_key(grams))
                spare.append(decide - inside)
                low.append(grams[: max(decide, inside)].view(np.int64))
                sketches.append(parity_sketch(grams))
            values = np.concatenate([np.zeros(0, np.int64), *low])
            cuts = np.cumsum([0, *map(len, low)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(spare, pa.int32()), pa.ListArray.from_arrays(pa.array(cuts), pa.array(values)),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_grams", "key", "spare", "low", "sketch"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(
        summarize, "doc_id bigint, text_hash bigint, n_grams bigint, key binary, spare int, low array<bigint>, sketch array<bigint>")


def low_limit(percent: int) -> int:
    return int(min(1.0, 1.5 * (100 - percent) / 100 + 0.02) * (1 << 63)) - 1


def families(sets: DataFrame, percent: int) -> DataFrame:
    """Groups of distinct sets that may have partners: node (the set's number) and family.

    N-grams are ranked rarest first. A set's deciding ones are its first in this order; those that no
    other set has cannot bring partners together. A rare one of what is left ties those of its sets that may
    be close, a common one ties each of its sets to the least.
    """
    grams = sets.select("node", "spare", F.explode("low").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("n_sets"))
    outside = F.col("gram") >= low_limit(percent)
    shared = grams.join(counts.where((F.col("n_sets") > 1) | outside), "gram")
    own = Window.partitionBy("node")
    order = own.orderBy(outside, F.when(~outside, F.col("n_sets")), "gram")
    deciding = reliable_checkpoint(
        shared.withColumn("place", F.row_number().over(order))
        .withColumn("inside", F.sum(F.when(outside, 0).otherwise(1)).over(own))
        .where(F.col("place") <= F.col("spare") + F.col("inside")).select("node", "gram"))
    holders = deciding.groupBy("gram").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    common = deciding.join(holders.where(F.col("n") > PAIRED), "gram").select(F.col("node").alias("a"), F.col("least").alias("b"))
    outlines = sets.select("node", F.struct("n_grams", "sketch").alias("outline"))
    rare = deciding.join(holders.where(F.col("n") <= PAIRED), "gram").join(outlines, "node").select("gram", "node", "outline")
    one, other = rare.toDF("gram", "a", "_a"), rare.toDF("gram", "b", "_b")
    paired = one.join(other, "gram").where((F.col("a") > F.col("b")) & may_be_close(F.col("_a"), F.col("_b"), percent)).select("a", "b")
    return components(common.union(paired)).select("node", F.col("component").alias("family"))


class Region:
    """Sets of one family, numbered by the n-grams that at least two of them have."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        grams, number, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.cumsum(seen > 1) - 1
        common = seen[number] > 1
        self.grams = place[number[common]]
        self.width = int(place[-1]) + 1
        self.offsets = np.r_[0, np.cumsum(common)][np.r_[0, np.cumsum(self.sizes)]]
        self.root = np.arange(len(sets))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = int(self.root[i])
        return i

    def own(self, i: int) -> np.ndarray:
        return self.grams[self.offsets[i] : self.offsets[i + 1]]

    def distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        has = np.zeros(self.width, dtype=bool)
        has[self.own(pivot)] = True
        both = np.array([np.count_nonzero(has[self.own(i)]) for i in members])
        return 1 - both / np.maximum(1, self.sizes[members] + self.sizes[pivot] - both)

    def entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and n-gram of every n-gram of ``members``."""
        lengths = self.offsets[members + 1] - self.offsets[members]
        return np.repeat(np.arange(len(members)), lengths), np.concatenate([self.grams[:0], *map(self.own, members)])

    def compare(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link all close pairs between two small groups, counting common n-grams COLUMNS at a time."""
        (rows, grams), (others, theirs) = self.entries(left), self.entries(right)
        used, grams = np.unique(grams, return_inverse=True)
        both = np.zeros((len(left), len(right)), dtype=np.int64)
        if len(used):
            at = np.searchsorted(used, theirs).clip(max=len(used) - 1)
            known = used[at] == theirs
            others, theirs = others[known], at[known]
        for low in range(0, len(used), COLUMNS):
            has = [np.zeros((len(x), COLUMNS), dtype=np.float32) for x in (left, right)]
            for matrix, row, column in zip(has, (rows, others), (grams, theirs), strict=True):
                here = (column >= low) & (column < low + COLUMNS)
                matrix[row[here], column[here] - low] = 1
            both += np.rint(has[0] @ has[1].T).astype(np.int64)
        union = self.sizes[left][:, None] + self.sizes[right][None, :] - both
        for x, y in zip(*np.nonzero((100 * both >= self.percent * union) & (union > 0)), strict=True):
            self.root[self.find(int(left[x]))] = self.find(int(right[y]))

    def join(self, members: np.ndarray) -> None:
        """Link all close pairs of ``members`` through Voronoi cells of pivots."""
        if len({self.find(int(i)) for i in members}) < 2:
            return
        if len(members) > CELL:
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            far = np.stack([self.distances(int(p), members) for p in pivots], axis=1)
            for k, p in enumerate(pivots):
                for i in members[100 * far[:, k] <= 100 - self.percent - 1e-6]:
                    self.root[self.find(int(i))] = self.find(int(p))
            inside = far <= far.min(axis=1, keepdims=True) + 2 * (1 - self.percent / 100) + 1e-9
            nearest = far.argmin(axis=1)
            cells = [members[inside[:, k]] for k in range(PIVOTS) if (nearest == k).any()]
            if sum(len(c) ** 2 for c in cells) < 0.7 * len(members) ** 2:
                for cell in cells:
                    self.join(cell)
                return
        members = members[np.argsort(self.sizes[members], kind="stable")]
        for k in range(0, len(members), CELL):
            left = members[k : k + CELL]
            for m in range(k, len(members), CELL):
                right = members[m : m + CELL]
                if 100 * self.sizes[left[-1]] < self.percent * self.sizes[right[0]]:
                    break
                self.compare(left, right)


def with_blocks(members: DataFrame) -> DataFrame:
    """``members`` (family, node, n_grams and more) with ``blocks``, the number that its family is cut into."""
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_grams") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    return members.join(sizes, "family")


def join_families(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect the close sets of each family: a and b. ``members`` has family, blocks, node and grams.

    Every pair of blocks is dealt to a task of its own, so a large family is spread like many small ones.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))
    dealt = members.withColumn("pair", F.explode(others)).select(
        "family", F.col("pair.i").alias("i"), F.col("pair.j").alias("j"), "node", "grams")

    def link(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        order = np.argsort(nodes, kind="stable")
        grams = group.column("grams").combine_chunks()
        values, offsets = grams.values.to_numpy(), grams.offsets.to_numpy()
        region = Region([values[offsets[i] : offsets[i + 1]] for i in order], percent)
        region.join(np.arange(len(order)))
        roots = np.array([region.find(i) for i in range(len(order))])
        tied = roots != np.arange(len(order))
        return pa.table({"a": nodes[order][tied], "b": nodes[order][roots[tied]]})

    return dealt.groupBy("family", "i", "j").applyInArrow(link, "a bigint, b bigint")


def member_sets(docs: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """The full n-gram sets of ``members`` (doc_id, key, node, family, blocks): family, blocks, node and grams.

    A bit table of the members' ids, of fixed size, spares the task most other texts.
    """
    id_slot = lambda c: F.pmod(F.xxhash64(F.coalesce(c, F.lit(-1))), F.lit(MEMBER_BITS))
    words = members.select(id_slot(F.col("doc_id")).alias("slot")).groupBy(F.shiftright("slot", 5).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toPandas()
    table = np.zeros(MEMBER_BITS // 32, dtype=np.uint32)
    table[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    shipped = docs.sparkSession.sparkContext.broadcast(table)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            picked = batch.filter(pa.array((shipped.value[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1 == 1))
            for part in small_batches([picked]):
                found = list(ngram_sets(part.column("text"), n))
                yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in found], pa.binary()),
                                                  pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], ["key", "grams"])

    read = docs.select(id_slot(F.col("doc_id").cast("bigint")).alias("slot"), F.col("text").cast("string").alias("text"))
    found = read.mapInArrow(sets, "key binary, grams array<bigint>")
    return found.join(members.select("key", "node", "family", "blocks"), "key").dropDuplicates(["node"]).select("family", "blocks", "node", "grams")


def join_similar(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents that are linked by similar texts, one row per row of ``docs``.

    Two documents link when their sets of ``n``-word runs have at least ``percent`` hundredths of their
    union in common. Returns doc_id, text_hash, n_grams (size of the set), component_id, the least doc_id
    that links reach, and group, a number that linked documents share and others don't. A text of fewer than ``n`` words is one run; null texts and texts without words have no
    runs and link with nothing. Equal sets are joined once, however many documents have them. Null ids
    count as larger than all others, an empty table gives no rows, and other columns are ignored.
    """
    summaries = reliable_checkpoint(set_summaries(docs, n, percent))
    distinct = summaries.where("n_grams > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("spare").alias("spare"),
                                                                 F.first("low").alias("low"), F.first("n_grams").alias("n_grams"),
                                                                 F.first("sketch").alias("sketch"))
    sets = reliable_checkpoint(distinct.withColumn("node", F.monotonically_increasing_id()))
    numbered = sets.select("node", "key", "doc_id")
    members = reliable_checkpoint(with_blocks(sets.select("node", "key", "doc_id", "n_grams").join(families(sets, percent), "node")))
    groups = components(join_families(member_sets(docs, members, n), percent))
    own = numbered.join(groups, "node", "left").select("key", "doc_id", F.coalesce("component", "node").alias("group"))
    least = own.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    own = own.join(least, "group").select("key", "group", "component_id")
    return summaries.select("doc_id", "text_hash", "n_grams", "key").join(own, "key", "left").select(
        "doc_id", "text_hash", "n_grams", F.coalesce("component_id", "doc_id").alias("component_id"), "group")


def keep_one_of_each(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group that join_similar finds, the one with the least id.

    Documents without words are in no group and all stay. All columns are kept; of repeated rows in a
    group one stays.
    """
    found = join_similar(docs, n, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = found.where("group is not null").groupBy("group").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash")
    wordless = found.where("group is null").select("doc_id", "text_hash").distinct()
    own = free_prefix(docs)
    place = [f"{own}known", f"{own}id", f"{own}hash"]

    def placed(rows: DataFrame, text_hash: Column) -> DataFrame:
        number = F.col("doc_id").cast("bigint")
        return rows.withColumns({place[0]: number.isNotNull(), place[1]: F.coalesce(number, F.lit(0)), place[2]: text_hash})

    kept = first.withColumn(f"{own}once", F.lit(True)).union(wordless.withColumn(f"{own}once", F.lit(False)))
    kept = placed(kept, F.col("text_hash")).select(*place, f"{own}once")
    # Keys without nulls serve the join and the count of repeats alike, so texts are shuffled once.
    repeats = Window.partitionBy(*place).orderBy(F.lit(1))
    return placed(docs, F.xxhash64(F.col("text").cast("string"))).join(kept, place).withColumn(f"{own}nth", F.row_number().over(repeats)).where(
        (F.col(f"{own}nth") == 1) | ~F.col(f"{own}once")).select(*docs.columns)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of ``documents`` with its group at 90 % of three-word runs in common."""
    found = join_similar(read_table(spark, folder, "documents"), n=3, percent=90)
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")
