"""Packing of tokenized documents into training sequences of fixed length.

The lengths of all pieces form a histogram of at most ``sequence_length`` counts, however many
documents there are. A configuration linear program over it (how often to use each combination of
lengths that fits a sequence) is solved by multiplicative weights: each length has a price that
falls as it gets covered, and a knapsack dynamic program finds the combinations worth most at the
current prices. The solution is rounded down to whole sequences, and best fit places what is left.

Placing the pieces needs no shuffle of texts. A piece's rank among those of its length names its
place in the plan.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from loadlens.llm.texts import text_array
from loadlens.operators.dims import reliable_checkpoint
from loadlens.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 0

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of blanks that are too long for it.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, chunk int, nth bigint"
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special tokens of a byte-level BPE file, with their ids.

    Such files write each byte as a printable character: printable Latin-1 bytes as themselves,
    the others, in order, from U+0100 on.
    """
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    return ranks, special


def token_encoder(ranks: dict[bytes, int], special: dict[str, int]) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids; a special token's string in a text becomes its id."""
    import tiktoken

    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            # The split pattern keeps a run of blanks in one piece, less the last if a word follows, but overflows on long ones.
            end = run.end() - (run.end() < len(text))
            parts += [encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"),
                      np.array(encoding._encode_single_piece(text[run.start() : end]), dtype=np.uint32)]
            at = end
        return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")])

    return encode


def cut(n_tokens: int, longest: int) -> list[tuple[int, int]]:
    """Start and length of each piece: all are ``longest`` but the first, which takes the remainder."""
    head = n_tokens % longest or longest
    return [(0, min(head, n_tokens))] + [(at, longest) for at in range(head, n_tokens, longest)]


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of each document, its tokens ending with END_ID (a null text has only that).

    ``chunk`` is the task that made the row and ``nth`` counts the chunk's pieces of that length.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(*shipped.value)
        chunk, seen = TaskContext.get().partitionId(), [0] * (sequence_length + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_array(batch.column("text")), strict=True):
                ids = np.append(encode(text.as_py()), END_ID).astype("<u4")
                for k, (start, length) in enumerate(cut(len(ids), sequence_length)):
                    crc = zlib.crc32(ids[start : start + length])
                    rows.append((doc_id, k, start, length, crc, chunk, seen[length]))
                    seen[length] += 1
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                names = [x.split()[0] for x in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(pieces, PIECES)


class Knapsack:
    """Most valuable fill of every capacity at given prices, each length usable again and again."""

    def __init__(self, sizes: np.ndarray, prices: np.ndarray, capacity: int):
        self.sizes = sizes
        self.value = np.zeros(capacity + 1)
        self.choice = np.full(capacity + 1, -1)
        upto = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
        for c in range(int(sizes[0]), capacity + 1):
            totals = self.value[c - sizes[: upto[c]]] + prices[: upto[c]]
            best = int(totals.argmax())
            if totals[best] > self.value[c - 1]:
                self.value[c], self.choice[c] = totals[best], best
            else:
                self.value[c], self.choice[c] = self.value[c - 1], -2

    def fill(self, capacity: int) -> list[int]:
        """Indices of the lengths that make up the best fill of ``capacity``."""
        out = []
        while capacity > 0 and self.choice[capacity] != -1:
            if (i := int(self.choice[capacity])) == -2:
                capacity -= 1
            else:
                out.append(i)
                capacity -= int(self.sizes[i])
        return out


def fractional_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int,
                        rate: float = 8.0, share: float = 0.1) -> dict[tuple[int, ...], float]:
    """Solve the configuration program by multiplicative weights: uses of each combination of lengths.

    A length's price is its size times exp(-rate * covered share). In each round every length that is
    still short, dearest first, is joined with the best fill of the space beside it, and each such
    combination covers ``share`` of its scarcest length.
    """
    covered = np.zeros(len(sizes))
    uses: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        if covered.min() >= 1:
            break
        prices = sizes * np.exp(-rate * covered)
        knapsack = Knapsack(sizes, prices, capacity)
        touched = np.zeros(len(sizes), dtype=bool)
        worth = knapsack.value[capacity - sizes] + prices
        for i in np.argsort(-worth, kind="stable"):
            if touched[i] or covered[i] >= 1:
                continue
            pattern = tuple(sorted([int(i), *knapsack.fill(capacity - int(sizes[i]))], reverse=True))
            kinds, copies = np.unique(pattern, return_counts=True)
            step = share * float((counts[kinds] / copies).min())
            covered[kinds] += step * copies / counts[kinds]
            touched[kinds] = True
            uses[pattern] = uses.get(pattern, 0.0) + step
    return uses


def best_fit(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts: equal sequences are filled together."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for i in range(len(sizes) - 1, -1, -1):
        size, left = int(sizes[i]), int(counts[i])
        while left:
            room = min((r for r in open_ if r >= size), default=None)
            if room is None:
                each = min(capacity // size, left)
                pattern, free, n = (), capacity, left // each
            else:
                pattern, n = open_[room].pop()
                if not open_[room]:
                    del open_[room]
                free, each = room, min(room // size, left)
                if n > left // each:
                    open_.setdefault(room, []).append((pattern, n - left // each))
                    n = left // each
            left -= n * each
            open_.setdefault(free - each * size, []).append((pattern + (i,) * each, n))
    return [x for group in open_.values() for x in group]


def pack_histogram(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH,
                   rounds: int = 120) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each; together they hold every piece once."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    left = np.array([histogram[s] for s in sizes.tolist()])
    plan: list[tuple[tuple[int, ...], int]] = []
    uses = fractional_patterns(sizes, left, capacity, rounds)
    tightest = sorted(uses, key=lambda p: (capacity - int(sizes[list(p)].sum()), -uses[p]))
    for pattern in tightest:
        kinds, copies = np.unique(pattern, return_counts=True)
        n = int(min(uses[pattern], (left[kinds] // copies).min()))
        if n:
            left[kinds] -= n * copies
            plan.append((pattern, n))
    plan += best_fit(sizes, left, capacity)
    return [(sizes[list(pattern)].tolist(), n) for pattern, n in plan]


class Places:
    """The plan as sorted arrays: the piece of a given length and rank has one sequence and offset."""

    def __init__(self, plan: list[tuple[list[int], int]]):
        rows, ranks, sequence = [], {}, 0
        for lengths, n in plan:
            at = 0
            for length in sorted(set(lengths), reverse=True):
                copies = lengths.count(length)
                rows.append((length, ranks.get(length, 0), sequence, copies, at))
                ranks[length] = ranks.get(length, 0) + copies * n
                at += copies * length
            sequence += n
        self.rows = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self.keys = (self.rows[:, 0] << 48) + self.rows[:, 1]

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first, sequence, copies, at = self.rows[np.searchsorted(self.keys, (length << 48) + rank, side="right") - 1].T
        turn, place = np.divmod(rank - first, copies)
        return sequence + turn, at + place * length


def pack(docs: DataFrame, tokenizer_path: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all documents into as few sequences of ``sequence_length`` tokens as the plan can.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only
    documents longer than a sequence are cut. Null and empty texts are one-token documents, repeated
    rows are packed each, an empty table gives no rows, and columns other than doc_id and text are
    ignored. The driver holds the length histogram (at most ``sequence_length`` counts) and the plan.
    """
    pieces = reliable_checkpoint(token_pieces(docs, tokenizer_path, sequence_length))
    runs = pieces.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places(pack_histogram(histogram, sequence_length)))
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("length", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(runs, ["length", "chunk"]).withColumn("rank", F.col("before") + F.col("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.of(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            names = [x.split()[0] for x in PLACED.split(", ")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names)

    return ranked.mapInArrow(place, PLACED)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` table with the tokenizer in the folder that TOKENIZER_DIR names."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
