"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Centroids are fitted on a bounded sample. Every vector is filed under its nearest centroid,
and a vector near a boundary under several. A query finds its nearest centroids through a
neighbour graph of the centroids, which fits in memory, and reads the lists whose centroid is
not much farther than the nearest one. How much farther is set by an audit: some queries are
also answered by comparing all vectors, and the ratio widens until enough neighbours agree. These
queries take no part in fitting the centroids. If no ratio is wide enough, all lists are read.

Inner products become distances by one more component, which gives all vectors one length.
Long lists are split into parts of bounded size that are searched by different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import stacked, usable_vectors
from ledgerflow.session import ship_code, work_dir

NEIGHBOURS = 20
# Queries that the audit answers in full, at most.
AUDITED = 200
RECALL = 0.95
# Vectors of a list in a small table, and the most in one part of a list.
LIST_ROWS = 200
PART_ROWS = 5_000
# A large table has half as many lists as the root of its size, so that lists and their number grow alike.
# The centroids have to fit in memory, which bounds them. They are fitted on a sample: so many vectors, or so
# many for each centroid if that is more.
MOST_LISTS = 2_000
FITTED = 20_000
FITTED_EACH = 40
# Vectors whose distances to all centroids are held together.
ROWS = 2_000
# A vector is also filed under centroids this much farther than its nearest one, up to so many.
BOUNDARY = 1.05
COPIES = 3


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = (x**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * x @ centroids.T
    return np.sqrt(np.maximum(squares, 0))


def list_count(vectors: int) -> int:
    """The number of lists for a table of so many vectors."""
    return max(1, min(vectors // LIST_ROWS, max(100, isqrt(vectors) // 2), MOST_LISTS))


def balanced_centroids(x: np.ndarray, count: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """k-means whose large clusters repel: a cluster's size adds to its distance, so sizes stay even."""
    random = np.random.default_rng(seed)
    centroids = x[random.choice(len(x), count, replace=False)]
    sizes = np.full(count, len(x) / count)
    for _ in range(rounds):
        repelled = 1 + 0.1 * np.log1p(sizes * count / len(x))
        own = np.concatenate([(_distances(x[at : at + ROWS], centroids) * repelled).argmin(axis=1) for at in range(0, len(x), ROWS)])
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


@dataclass
class ListIndex:
    """Centroids with a graph of each one's nearest others."""

    centroids: np.ndarray
    graph: np.ndarray
    length: float
    ratio: float = 1.0

    @classmethod
    def fit(cls, sample: np.ndarray, length: float, lists: int) -> ListIndex:
        """``length`` is the largest length of any vector, and ``lists`` how many lists there shall be."""
        index = cls(np.zeros((0, 0)), np.zeros((0, 0), int), length)
        x = index.levelled(sample)
        index.centroids = balanced_centroids(x, min(lists, len(x)))
        index.graph = _distances(index.centroids, index.centroids).argsort(axis=1)[:, 1:17]
        return index

    def levelled(self, x: np.ndarray) -> np.ndarray:
        """The vectors with the component that gives all of them the same length."""
        rest = np.maximum(self.length**2 - (x**2).sum(axis=1), 0)
        return np.column_stack([x, np.sqrt(rest)])

    def lists_of(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) pairs under which the vectors ``x`` are filed."""
        found = [self._lists_of(x[at : at + ROWS]) for at in range(0, len(x), ROWS)]
        return np.concatenate([row + at * ROWS for at, (row, _) in enumerate(found)]), np.concatenate([to for _, to in found])

    def _lists_of(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = _distances(self.levelled(x), self.centroids)
        order = distance.argsort(axis=1)[:, :COPIES]
        near = np.take_along_axis(distance, order, axis=1)
        row, rank = np.nonzero(near <= BOUNDARY * near[:, :1])
        return row, order[row, rank]

    def search(self, query: np.ndarray) -> np.ndarray:
        """The lists that ``query`` has to read: a walk over the centroid graph, from near to far.

        The walk goes on from every centroid within the ratio, and so ends at those beyond it.
        """
        if np.isinf(self.ratio):
            return np.arange(len(self.centroids))
        point = np.append(query, 0.0)
        distance = np.full(len(self.centroids), np.inf)
        front = np.arange(0, len(self.centroids), 8)
        distance[front] = np.linalg.norm(self.centroids[front] - point, axis=1)
        walked = np.zeros(len(distance), bool)
        while True:
            front = np.flatnonzero((distance <= max(self.ratio, 1.0) * distance.min()) & ~walked)
            if not len(front):
                return np.flatnonzero(distance <= self.ratio * distance.min())
            walked[front] = True
            new = np.unique(self.graph[front])
            new = new[np.isinf(distance[new])]
            distance[new] = np.linalg.norm(self.centroids[new] - point, axis=1)


def _best(
    query: np.ndarray, query_id: np.ndarray, x: np.ndarray, vec_id: np.ndarray, count: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``count`` best vectors: largest product first, then smallest id; never itself."""
    for at in range(0, len(query), 256):
        for own, scores in zip(query_id[at : at + 256], query[at : at + 256] @ x.T):
            scores[vec_id == own] = -np.inf
            n = min(count, len(scores))
            # everything as good as the last one counts, so that ties are settled by id
            near = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
            near = near[np.isfinite(scores[near])]
            near = near[np.lexsort((vec_id[near], -scores[near]))][:count]
            yield own, vec_id[near], scores[near]


def _searched(rows: DataFrame, count: int) -> DataFrame:
    """Rows of (queries, vectors), each a list of structs, to (query_id, vec_id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, vectors in zip(batch["queries"], batch["vectors"]):
                q, v = queries.values, vectors.values
                query, query_id = stacked(q.field("embedding")), q.field("vec_id").to_numpy()
                found = _best(query, query_id, stacked(v.field("embedding")), v.field("vec_id").to_numpy(), count)
                columns = [(np.full(len(ids), own), ids, scores) for own, ids, scores in found]
                if columns:
                    own, ids, scores = map(np.concatenate, zip(*columns))
                    yield pa.record_batch({"query_id": own, "vec_id": ids, "score": scores})

    return rows.select("queries", "vectors").mapInArrow(search, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, count: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # a vector may be met in several lists
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _audited(index: ListIndex, vectors: DataFrame, some: pa.Table, count: int) -> ListIndex:
    """The index with the smallest ratio at which RECALL of the true neighbours of the queries ``some`` lie in the lists read."""
    query, query_id = stacked(some["embedding"].combine_chunks()), some["vec_id"].to_numpy()
    if not len(query):
        return index

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, vec_id = stacked(batch["embedding"]), batch["vec_id"].to_numpy()
            for own, ids, scores in _best(query, query_id, x, vec_id, count) if len(x) else ():
                yield pa.record_batch({"query_id": np.full(len(ids), own), "vec_id": ids, "score": scores})

    true = _ranked(vectors.mapInArrow(compare, "query_id long, vec_id long, score double"), count)
    near = vectors.join(F.broadcast(true.select("query_id", "vec_id")), "vec_id").toArrow()
    row, filed = index.lists_of(stacked(near["embedding"].combine_chunks()))
    of = {own: at for at, own in enumerate(query_id)}
    asked = np.array([of[own] for own in near["query_id"].to_pylist()], np.int64)
    for ratio in np.linspace(1, 2, 101):
        index = replace(index, ratio=float(ratio))
        reads = np.zeros((len(query), len(index.centroids)), bool)
        for at, point in enumerate(query):
            reads[at, index.search(point)] = True
        found = np.bincount(row, reads[asked[row], filed], len(asked)) > 0
        if found.mean() >= RECALL:
            return index
    return replace(index, ratio=np.inf)


def nearest_by_product(vectors: DataFrame, is_query: str, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` vectors with the largest inner product with each query, found by the index.

    ``is_query`` is a condition on vec_id; candidates are all usable vectors but the query's own
    row. Returns query_id, rank (from 1), vec_id and score, ties by the smaller vec_id. Vectors
    without a direction take no part (see ``usable_vectors``). No queries give no rows.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    stored = work_dir(spark, "vectors")
    usable_vectors(vectors).write.parquet(stored)
    usable = spark.read.schema("vec_id long, embedding array<double>").parquet(stored)
    queries = usable.where(is_query)
    length = usable.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).first()[0]
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    audited = queries.orderBy(F.xxhash64(F.lit("audit"), "vec_id"), "vec_id").limit(AUDITED).toArrow()
    others = usable.where(~F.col("vec_id").isin(audited["vec_id"].to_pylist()))
    lists = list_count(usable.count())
    sample = others.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(FITTED, FITTED_EACH * lists)).toArrow()
    if not len(sample):
        sample = audited
    index = ListIndex.fit(stacked(sample["embedding"].combine_chunks()), float(np.sqrt(length)), lists)
    index = _audited(index, usable, audited, count)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                row, to = index.lists_of(stacked(batch["embedding"]))
                yield batch.take(pa.array(row)).append_column("list", pa.array(to, pa.int64()))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                lists = [index.search(query) for query in stacked(batch["embedding"])]
                row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
                yield batch.take(pa.array(row)).append_column("list", pa.array(np.concatenate(lists), pa.int64()))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        # there is a bounded number of lists, so their sizes fit in one expression
        sizes = {row["list"]: row["count"] for row in rows.groupBy("list").count().collect()}
        split = F.array(*[F.lit(sizes.get(at, 0) // PART_ROWS + 1) for at in range(len(index.centroids))])
        part = F.pmod(F.xxhash64("vec_id"), F.get(split, F.col("list").cast("int")))
        grouped = rows.groupBy("list", part.alias(f"{name}_part"))
        return grouped.agg(F.collect_list(F.struct("vec_id", "embedding")).alias(name))

    schema = "vec_id long, embedding array<double>, list long"
    filed, asked = parts(usable.mapInArrow(file, schema), "vectors"), parts(queries.mapInArrow(ask, schema), "queries")
    return _ranked(_searched(filed.join(asked, "list"), count), count)
