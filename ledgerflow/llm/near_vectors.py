"""Near-duplicate vectors by cosine, found by refining a neighbour graph (NN-descent).

Equal vectors go on as one. Each vector keeps a short list of its nearest others, which grows
while it is full of links. In each round new candidates come from vectors that fall on the same
sides of random planes, and from comparing a vector's neighbours with each other, because
neighbours of neighbours are often neighbours.

Some vectors get an invented partner just inside the linking angle, so there always are links to
look for. Rounds go on until the lists of these vectors hold nearly all their links. If they never
do, all vectors are compared.

A list that is still full of links may have left some out. Vectors with such lists are dense: they
are compared with each other exactly, in blocks of bounded size. Blocks lie around pivots, so that
most pairs of blocks are known to be too far apart, or so close that all their vectors are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.groups import linked_groups
from ledgerflow.llm.vectors import stacked, usable_vectors
from ledgerflow.session import ship_code, work_dir

COSINE = 0.95
# A list holds a few of the nearest others. While all of it are links it grows, up to so many.
SHORT = 10
LIST = 40
ROUNDS = 8
AUDITED = 400
RECALL = 0.99
# Vectors that are neighbours in the order of their signs and are compared with each other.
BLOCK = 500
# The most vectors on either side of an exact comparison, and the most pivots.
TILE = 2_000
PIVOTS = 256
EDGES = "a long, b long, cosine double"


def _unit(column) -> np.ndarray:
    x = stacked(column)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _signs(seed: int, planes: int = 48):
    """Adds ``code``: on which side of each of ``planes`` random planes a vector lies."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _unit(batch["v"])
                sides = x @ np.random.default_rng(seed).normal(size=(x.shape[1], planes)) > 0
                yield batch.append_column("code", pa.array(sides @ (1 << np.arange(planes)[::-1]), pa.int64()))

    return sign


def _edges(ids: np.ndarray, x: np.ndarray, cosine: float) -> pa.RecordBatch:
    """Each vector's nearest others among ``x``: three, or all that are linked up to the length of a list."""
    found = x @ x.T
    found[ids[:, None] == ids] = -2
    n = min(LIST, len(ids))
    near = np.argpartition(-found, n - 1, axis=1)[:, :n]
    near = np.take_along_axis(near, np.take_along_axis(-found, near, axis=1).argsort(axis=1), axis=1)
    value = np.take_along_axis(found, near, axis=1)
    a, rank = np.nonzero((value > -2) & ((value >= cosine) | (np.arange(n) < 3)))
    return pa.record_batch({"a": ids[a], "b": ids[near[a, rank]], "cosine": value[a, rank]})


def _partners(x: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector another one just inside the linking angle, in a random direction."""
    away = np.random.default_rng(6).normal(size=x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    angle = 0.98 * np.arccos(cosine)
    return np.cos(angle) * x + np.sin(angle) * away


def _reached(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a table of links the first row of their group, or -1 without a link."""
    row, column = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for first in np.flatnonzero(linked.any(axis=1)):
        front = np.array([first]) if row[first] < 0 else np.array([], int)
        while len(front):
            row[front] = first
            new = np.flatnonzero(linked[front].any(axis=0) & (column < 0))
            column[new] = first
            front = np.flatnonzero(linked[:, new].any(axis=1) & (row < 0))
    return row, column


def _tile(cosine: float):
    """Compares the vectors of part ``i`` with those of part ``j``: number of links, and one vector that links reach."""

    def compare(rows: pa.Table) -> pa.Table:
        part, ids, weight = (rows[c].to_numpy() for c in ("part", "id", "weight"))
        x, i, j = _unit(rows["v"].combine_chunks()), rows["i"][0].as_py(), rows["j"][0].as_py()
        one, two = np.flatnonzero(part == i), np.flatnonzero(part == j)
        linked = (x[one] @ x[two].T >= cosine) & (ids[one][:, None] != ids[two])
        row, column = _reached(linked)
        sides = [(one, linked @ weight[two], row)]
        if i != j:
            sides.append((two, linked.T @ weight[one], column))
        at, n, to = map(np.concatenate, zip(*[(side[to >= 0], n[to >= 0], one[to[to >= 0]]) for side, n, to in sides]))
        return pa.table({"id": ids[at], "n": n, "to": ids[to]})

    return compare


def _dense_links(dense: DataFrame, cosine: float, tile: int, stored) -> tuple[DataFrame, DataFrame]:
    """All links among ``dense`` (id, weight, v): (id, n) whose sums count them, and (a, b) that connect the same groups."""
    spark, angle = dense.sparkSession, np.arccos(cosine)
    count = dense.count()
    # a small table is cut as well, so that all cores have work
    tile = min(tile, count // 16 + 1)
    some = dense.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, count // tile + 1)).toArrow()
    if not count:
        return dense.select("id", F.col("weight").alias("n")), dense.select(F.col("id").alias("a"), F.col("id").alias("b"))
    pivots, pivot_id = _unit(some["v"].combine_chunks()), some["id"].to_pylist()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _unit(batch["v"]) @ pivots.T
                cell = found.argmax(axis=1)
                yield batch.append_column("cell", pa.array(cell, pa.int32())).append_column("near", pa.array(found.max(axis=1)))

    kind = dense.schema["v"].dataType.simpleString()
    placed = stored("placed", dense.mapInArrow(place, f"id long, weight long, v {kind}, cell int, near double"))
    size, weight, radius = np.zeros(len(pivots), int), np.zeros(len(pivots), int), np.zeros(len(pivots))
    for row in placed.groupBy("cell").agg(F.count("*").alias("n"), F.sum("weight").alias("w"), F.min("near").alias("near")).collect():
        size[row.cell], weight[row.cell], radius[row.cell] = row.n, row.w, np.arccos(np.clip(row.near, -1, 1))
    apart = np.arccos(np.clip(pivots @ pivots.T, -1, 1))
    np.fill_diagonal(apart, 0)
    reach = radius[:, None] + radius
    whole = apart + reach <= angle - 1e-6
    open_ = np.triu(~whole & (apart - reach <= angle + 1e-6))

    # cells whose vectors are all linked need no comparison
    first, all_linked = whole.argmax(axis=1), whole.any(axis=1)
    cells = spark.createDataFrame(
        [(c, int(whole[c] @ weight), bool(whole[c, c]), pivot_id[first[c]]) for c in np.flatnonzero(all_linked).tolist()],
        "cell int, others long, own boolean, to long",
    )
    sure = placed.select("id", "weight", "cell").join(cells, "cell")
    sure = sure.select("id", F.expr("others - if(own, weight, 0)").alias("n"), "to")
    ends = [(pivot_id[a], pivot_id[b]) for a, b in np.argwhere(np.triu(whole, 1)).tolist()]

    parts = -(-size // tile)
    begin = np.cumsum(parts) - parts
    numbered = F.get(F.lit(begin.tolist()), F.col("cell")) + F.pmod(F.xxhash64("id"), F.get(F.lit(np.maximum(parts, 1).tolist()), F.col("cell")))
    listed = spark.createDataFrame([(c, int(begin[c] + p)) for c in range(len(parts)) for p in range(parts[c])], "cell int, part long")
    pairs = spark.createDataFrame(np.argwhere(open_).tolist(), "one int, two int")
    tasks = pairs.join(listed.toDF("one", "i"), "one").join(listed.toDF("two", "j"), "two").where("i <= j").select("i", "j")
    sides = tasks.select(F.col("i").alias("part"), "i", "j").union(tasks.where("i < j").select(F.col("j").alias("part"), "i", "j"))
    rows = placed.select("id", "weight", "v", numbered.cast("long").alias("part")).join(sides, "part")
    compared = rows.groupBy("i", "j").applyInArrow(_tile(cosine), "id long, n long, to long")
    found = stored("dense", compared.union(sure))
    edges = found.select(F.col("id").alias("a"), F.col("to").alias("b")).union(spark.createDataFrame(ends, "a long, b long"))
    return found.select("id", "n"), edges


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE, rounds: int = ROUNDS, tile: int = TILE) -> DataFrame:
    """Links between vectors whose cosine is at least ``cosine``, and the groups they form.

    Returns one row per vec_id: vec_id, n_links (other vectors linked to it), component_id (the
    smallest vec_id that links reach) and kept (whether that is its own). Null and zero vectors
    and those with null or non-finite components link with nothing; rows without an id are left
    out, and repeated rows count once. Other columns are ignored.

    If ``rounds`` rounds do not find enough of the links, all vectors are compared with each
    other, ``tile`` with ``tile`` at a time. That takes time that grows with the square of the table.
    """
    spark = vectors.sparkSession
    ship_code(spark)

    def stored(name: str, rows: DataFrame) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    # floats stay floats while they are moved; they are computed with as doubles
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    usable = usable_vectors(vectors).select("vec_id", F.col("embedding").cast(kind).alias("v"))
    usable = usable.withColumns({"k": F.xxhash64("v"), "l": F.xxhash64(F.lit(1), "v")})
    firsts = stored("firsts", usable.groupBy("k", "l", "v").agg(F.min("vec_id").alias("id")))
    copies = stored("copies", usable.select("vec_id", "k", "l").distinct().join(firsts.select("k", "l", "id"), ["k", "l"]).select("vec_id", "id"))
    heads = stored("heads", firsts.select("id", "v").join(copies.groupBy("id").agg(F.count("*").alias("weight")), "id").select("id", "weight", "v"))

    some = heads.orderBy(F.xxhash64("id"), "id").limit(AUDITED).toArrow()
    asked_id = some["id"].to_numpy()
    searched = heads.select("id", "v")
    if len(asked_id):
        asked = _unit(some["v"].combine_chunks())
        low, high = heads.agg(F.min("id"), F.max("id")).first()
        free = high + 1 if high < 2**62 else low - len(asked)
        partners = [(free + at, x) for at, x in enumerate(_partners(asked, cosine).tolist())]
        searched = stored("searched", searched.union(spark.createDataFrame(partners, f"id long, v {kind}")))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                links = (asked @ _unit(batch["v"]).T >= cosine) & (asked_id[:, None] != batch["id"].to_numpy())
                yield pa.record_batch({"a": asked_id, "n": links.sum(axis=1)})

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                yield _edges(part["id"].to_numpy(), _unit(part["v"]), cosine)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                held = members.values
                yield _edges(held.field("id").to_numpy(), _unit(held.field("v")), cosine)

    nearest_first = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")

    def nearest(edges: DataFrame) -> DataFrame:
        ranked = edges.withColumn("rank", F.row_number().over(nearest_first))
        return ranked.where((F.col("rank") <= SHORT) | (F.col("rank") <= LIST) & (F.col("cosine") >= cosine)).drop("rank")

    graph, complete = spark.createDataFrame([], EDGES), not len(asked_id)
    true = {} if complete or not rounds else {
        row.a: row.n for row in searched.mapInArrow(audit, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).collect()
    }
    for done in range(rounds if len(asked_id) else 0):
        new = graph
        for seed in range(3 * done, 3 * done + 3):
            coded = searched.mapInArrow(_signs(seed), f"id long, v {kind}, code long")
            # the id spreads vectors with one code over tasks
            new = new.union(coded.repartitionByRange("code", "id").sortWithinPartitions("code", "id").mapInArrow(start, EDGES))
        if done:
            # a vector's neighbours on either side, itself included, compared with each other
            around = graph.union(nearest(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))).select("a", "b")
            around = around.union(searched.select(F.col("id").alias("a"), F.col("id").alias("b"))).distinct()
            members = around.join(searched.withColumnRenamed("id", "b"), "b")
            members = members.groupBy("a").agg(F.collect_list(F.struct(F.col("b").alias("id"), "v")).alias("members"))
            new = new.union(members.select("members").mapInArrow(refine, EDGES))
        graph = stored("lists", nearest(new.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))))
        held = graph.where((F.col("cosine") >= cosine) & F.col("a").isin(asked_id.tolist())).groupBy("a").count().collect()
        held = {row["a"]: row["count"] for row in held}
        shares = [1 if held.get(a, 0) >= min(LIST, n) else held.get(a, 0) / n for a, n in true.items()]
        complete = np.mean(shares) >= RECALL
        if done and complete:
            break

    links = graph.where(F.col("cosine") >= cosine).select("a", "b")
    full = links.groupBy("a").count().where(F.col("count") >= LIST).select(F.col("a").alias("id"))
    dense = heads.join(full, "id", "left_semi") if complete else heads
    counted, joined = _dense_links(dense, cosine, tile, stored)
    marked = heads.select("id", "weight").join(dense.select("id", F.lit(True).alias("dense")), "id", "left")
    marked = stored("marked", marked.select("id", "weight", F.coalesce("dense", F.lit(False)).alias("dense")))
    both = links.union(links.select("b", "a")).distinct()
    both = both.join(marked.toDF("a", "own", "one"), "a").join(marked.toDF("b", "weight", "two"), "b")
    sparse = stored("sparse", both.where("not (one and two)").select("a", "b", "weight"))

    counts = counted.union(sparse.select("a", "weight")).union(marked.select("id", F.col("weight") - 1))
    counts = counts.groupBy("id").agg(F.sum("n").alias("n"))
    groups = linked_groups(joined.union(sparse.select("a", "b")).union(copies.toDF("a", "b")))
    found = copies.join(counts, "id").groupBy("vec_id").agg(F.max("n").alias("n"))
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).dropna().distinct()
    found = every.join(found, "vec_id", "left").join(groups.withColumnRenamed("item", "vec_id"), "vec_id", "left")
    found = found.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.expr("vec_id = component_id"))
