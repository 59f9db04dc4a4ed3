"""Exact search for the vectors with the largest inner products, by metric trees.

A tree is made of pages. An entry of a page is a vector, or a page below together with the vector it is
built around, the radius that covers all vectors there and the largest of their norms. Each entry also
keeps its distance to the vector that its own page is built around. By the triangle inequality these
bound the distance from a query to everything below an entry, and with the norms that bounds the
products. Pages are read best bound first, most distances are never computed, and the search ends when
no bound reaches the results in hand.

Vectors are dealt to the nearest of a few routing vectors, and each such region becomes trees of bounded
size. A query first searches the tree it stands in. What it finds there rules out other regions.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loadlens.operators.dims import reliable_checkpoint
from loadlens.sources.tables import read_table

#: Entries of a leaf page, and pages below another.
PAGE, FAN = 1024, 16
#: Routing vectors, and numbers (vectors times components) that one tree, or one block of queries, may have.
REGIONS, TREE_NUMBERS = 64, 1 << 22
#: Rounding may lower a bound by less than this share of the squared norms.
SLACK = 1e-6

FOUND = "query_row bigint, query_id bigint, vec_id bigint, score bigint"
TREE = ["region", "part", "block"]


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The integer lists as rows, short ones filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two matrices."""
    squares = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    return np.sqrt(np.maximum(squares, 0))


def most_product(square: float, distance: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """The largest inner product of a vector of this squared norm with others at least so far away and at most so long."""
    return np.minimum((square + norms**2 - np.maximum(distance, 0) ** 2) / 2, square**0.5 * norms)


class Page(NamedTuple):
    """Entries of a page. Those of a leaf are all rows of a slice, since rows are kept in the order of their pages."""

    rows: slice
    middles: np.ndarray
    apart: np.ndarray
    radius: np.ndarray
    norms: np.ndarray
    below: list[Page]


class MetricTree:
    """A tree over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, numbers: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        leaves: list[np.ndarray] = []
        self.root = self.build(np.arange(len(vectors)), self.vectors[0], leaves)
        self.centre = self.vectors[0]
        order = np.concatenate(leaves)
        self.whole, self.vectors, self.ids, self.numbers = vectors[order], self.vectors[order], ids[order], numbers[order]
        self.longest = float(self.norms.max())

    def build(self, members: np.ndarray, centre: np.ndarray, leaves: list[np.ndarray]) -> Page:
        if len(members) <= PAGE:
            first = sum(map(len, leaves))
            leaves.append(members)
            return Page(slice(first, first + len(members)), centre[None, :], apart(self.vectors[members], centre[None, :])[:, 0],
                        np.zeros(len(members)), self.norms[members], [])
        routes = members[np.linspace(0, len(members) - 1, FAN).astype(int)]
        nearest = apart(self.vectors[members], self.vectors[routes]).argmin(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(members):  # mostly copies, which no routing vector tells apart
            nearest = np.arange(len(members)) * FAN // len(members)
        groups = [members[nearest == k] for k in np.unique(nearest)]
        middles = self.vectors[routes[np.unique(nearest)]]
        radius = [apart(self.vectors[g], m[None, :]).max() for g, m in zip(groups, middles, strict=True)]
        norms = [self.norms[g].max() for g in groups]
        return Page(slice(0, 0), middles, apart(middles, centre[None, :])[:, 0], np.array(radius), np.array(norms),
                    [self.build(g, m, leaves) for g, m in zip(groups, middles, strict=True)])

    def products(self, query: np.ndarray, length: float, rows: np.ndarray | slice) -> np.ndarray:
        """Exact inner products; those that no long integer holds become the nearest that one does."""
        if length * self.longest < 2.0**53:
            return self.vectors[rows] @ query.astype(np.float64)
        exact = self.whole[rows].astype(object) @ query.astype(object)
        return np.array([min(max(x, -(1 << 63)), (1 << 63) - 1) for x in exact], dtype=np.int64)

    def search(self, query: np.ndarray, own: int, k: int, least: float) -> list[tuple[int, int]]:
        """Up to ``k`` pairs of negated product and id, best first, of products of at least ``least``; row ``own`` is left out."""
        point = query.astype(np.float64)[None, :]
        square = float((point**2).sum())
        slack = SLACK * (square + self.longest**2)
        best: list[tuple[int, int]] = []
        pages = [(-np.inf, 0, float(apart(point, self.centre[None, :])[0, 0]), self.root)]
        pushed = 0
        while pages and -pages[0][0] >= least - slack:
            _, _, far, page = heapq.heappop(pages)
            near = most_product(square, np.abs(far - page.apart) - page.radius, page.norms) >= least - slack
            if not page.below:
                # Copying the rows in reach only pays if they are few.
                few = np.count_nonzero(near) < len(near) / 4
                rows = np.flatnonzero(near) + page.rows.start if few else page.rows
                scores = self.products(query, square**0.5, rows)
                at = np.flatnonzero(scores >= least)
                if len(at) > 2 * k + 2:  # more than can count, but for ties with the last
                    at = at[scores[at] >= np.partition(scores[at], -k - 1)[-k - 1]]
                rows = rows[at] if few else at + page.rows.start
                good = self.numbers[rows] != own
                found = zip((-int(x) for x in scores[at[good]]), self.ids[rows[good]].tolist(), strict=True)
                best = sorted([*best, *found])[:k]
                least = max(least, -best[-1][0]) if len(best) == k else least
                continue
            entries = np.flatnonzero(near)
            distances = apart(point, page.middles[entries])[0]
            reach = most_product(square, distances - page.radius[entries], page.norms[entries])
            for i, bound, distance in zip(entries.tolist(), reach.tolist(), distances.tolist(), strict=True):
                pushed += 1
                heapq.heappush(pages, (-bound, pushed, distance, page.below[i]))
        return best


def search_trees(vectors: DataFrame, queries: DataFrame, k: int, width: int) -> DataFrame:
    """The ``k`` best partners of each query in each tree it is dealt to. Both sides have TREE, row, vec_id and vector."""
    def search(members: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if members.num_rows and asking.num_rows:
            tree = MetricTree(as_matrix(members["vector"], width), members["vec_id"].to_numpy(), members["row"].to_numpy())
            rows = zip(as_matrix(asking["vector"], width), *(asking[c].to_pylist() for c in ("row", "vec_id", "least")), strict=True)
            for vector, row, vec_id, least in rows:
                found += [(row, vec_id, other, -score) for score, other in tree.search(vector, row, k, -np.inf if least is None else least)]
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table({name.split()[0]: pa.array(c, pa.int64()) for name, c in zip(FOUND.split(", "), columns, strict=True)})

    return vectors.groupBy(*TREE).cogroup(queries.groupBy(*TREE)).applyInArrow(search, FOUND)


def deal_to_regions(vectors: DataFrame, routes: np.ndarray) -> DataFrame:
    """Each vector with its norm, its region (the nearest of ``routes``) and how far it is from that."""
    shipped, width = vectors.sparkSession.sparkContext.broadcast(routes.astype(np.float64)), routes.shape[1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = as_matrix(batch.column("vector"), width).astype(np.float64)
            distances = apart(own, shipped.value)
            more = distances.argmin(axis=1), distances.min(axis=1), np.sqrt((own**2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, more)], [*batch.schema.names, "region", "far", "norm"])

    return vectors.mapInArrow(deal, "vec_id bigint, vector array<bigint>, asks boolean, region bigint, far double, norm double")


def open_regions(queries: DataFrame, routes: np.ndarray, radius: np.ndarray, norms: np.ndarray) -> DataFrame:
    """``queries`` (row, vec_id, vector, least) with ``regions``, those that may hold a product of at least ``least``."""
    shipped = queries.sparkSession.sparkContext.broadcast((routes.astype(np.float64), radius, norms))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, reach, longest = shipped.value
        for batch in batches:
            own = as_matrix(batch.column("vector"), known.shape[1]).astype(np.float64)
            least = batch.column("least").cast(pa.float64()).fill_null(-np.inf).to_numpy()
            regions = []
            for far, square, bar in zip(apart(own, known), (own**2).sum(axis=1), least, strict=True):
                bounds = most_product(float(square), far - reach, longest)
                regions.append(np.flatnonzero(bounds >= bar - SLACK * (square + longest.max() ** 2)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(regions, pa.list_(pa.int64()))], [*batch.schema.names, "regions"])

    return queries.mapInArrow(choose, "row bigint, vec_id bigint, vector array<bigint>, least bigint, home_region bigint, home_part bigint, regions array<bigint>")


def largest_products(vectors: DataFrame, asks: Column, k: int, scale: int = 256) -> DataFrame:
    """For each row that ``asks`` picks, the ``k`` other rows with the largest inner products: query_id, rank, vec_id, score.

    Components count as floor(scale * x). Of equal scores the smaller vec_id comes first. All rows are
    candidates, copies of the query included, and a query has fewer than ``k`` results only if there are
    fewer candidates. Rows without a vec_id, and vectors that are null or hold a null or a number that
    isn't finite, take no part. Short vectors count as followed by zeros. Repeated rows each ask and
    answer, an empty table gives no rows, and other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("bigint"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    width = max(1, usable.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(REGIONS).select("vector").toArrow()
    routes = np.unique(as_matrix(sample["vector"], width), axis=0) if sample.num_rows else np.zeros((1, width), np.int64)
    dealt = reliable_checkpoint(deal_to_regions(usable, routes).withColumn("row", F.monotonically_increasing_id()))

    per_region = dealt.groupBy("region").agg(F.count("*").alias("n"), F.max("far").alias("far"), F.max("norm").alias("norm")).collect()
    radius, norms, parts = np.full(len(routes), -np.inf), np.zeros(len(routes)), [1] * len(routes)
    for r in per_region:
        radius[r.region], norms[r.region], parts[r.region] = r.far, r.norm, -(-r.n * width // TREE_NUMBERS)
    n_parts = F.get(F.array(*map(F.lit, parts)), F.col("region").cast("int"))
    placed = dealt.withColumn("part", F.pmod(F.xxhash64("row"), n_parts))

    home = placed.select("region", "part", F.lit(0).alias("block"), "row", "vec_id", "vector", F.lit(None).cast("bigint").alias("least"), "asks")
    first = reliable_checkpoint(search_trees(home, home.where("asks"), k, width))
    bars = first.groupBy("query_row").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    asking = placed.where("asks").join(bars, F.col("row") == F.col("query_row"), "left").select(
        "row", "vec_id", "vector", "least", F.col("region").alias("home_region"), F.col("part").alias("home_part"))
    blocks = max(1, -(-placed.where("asks").count() * width // TREE_NUMBERS))
    spread = (open_regions(asking, routes, radius, norms).withColumn("region", F.explode("regions"))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), n_parts.cast("bigint") - 1)))
              .where((F.col("region") != F.col("home_region")) | (F.col("part") != F.col("home_part")))
              .select("region", "part", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), "row", "vec_id", "vector", "least"))
    every_block = placed.select("region", "part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "row", "vec_id", "vector")
    found = first.unionByName(search_trees(every_block, spread, k, width))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest products of every fiftieth vector of ``embeddings`` with all others."""
    return largest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
