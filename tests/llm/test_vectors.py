"""Vector search and vector groups against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerflow.llm.near_vectors import LIST, _edges, _unit, near_vector_groups
from ledgerflow.llm.posting_lists import ListIndex, list_count, nearest_by_product
from tests.conftest import spark

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def _vectors() -> np.ndarray:
    random = np.random.default_rng(2)
    x = random.normal(size=(800, 16))
    x[100:300] = x[0] + random.normal(scale=0.12, size=(200, 16))  # a dense group around the limit
    x[300:340] = x[1]  # exact copies
    return x.astype(np.float32)


def _odd_rows() -> list[tuple]:
    return [
        (9_001, None, ""),
        (9_002, [0.0] * 16, ""),
        (9_003, [float("nan")] + [1.0] * 15, ""),
        (9_004, [None] + [1.0] * 15, ""),
        (None, [1.0] * 16, ""),
    ]


def test_groups_hold_every_link(spark):
    x = _vectors()
    rows = [(n, v.tolist(), "") for n, v in enumerate(x)] + _odd_rows()
    found = near_vector_groups(spark.createDataFrame(rows, SCHEMA)).toPandas().set_index("vec_id").sort_index()
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    assert found.n_links[: len(x)].sum() >= 0.99 * (linked.sum() - len(x))
    assert (found.n_links.loc[np.arange(len(x))].to_numpy() <= linked.sum(axis=1) - 1).all()
    assert set(found.component_id.loc[300:339]) == {1}
    assert found.n_links.loc[[9_001, 9_002, 9_003, 9_004]].tolist() == [0] * 4
    assert len(found) == len(x) + 4


def _linked(x: np.ndarray) -> np.ndarray:
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1)[:, None]
    return (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)


def test_links_are_complete_without_a_search_and_in_small_tiles(spark):
    x = _vectors()
    rows = spark.createDataFrame([(n, v.tolist(), "") for n, v in enumerate(x)], SCHEMA)
    found = near_vector_groups(rows.union(rows.limit(5)), rounds=0, tile=30).toPandas().set_index("vec_id").sort_index()
    assert found.n_links.tolist() == _linked(x).sum(axis=1).tolist()


def test_lists_stay_short_in_a_dense_group(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(1_500, 32))
    x[:700] = x[0] + random.normal(scale=0.2, size=(700, 32))  # distinct vectors, nearly all of them linked
    x[700:900] = x[700] + random.normal(scale=0.01, size=(200, 32))  # so close that none needs a comparison
    x = x.astype(np.float32)
    rows = [(n, v.tolist(), "") for n, v in enumerate(x)]
    found = near_vector_groups(spark.createDataFrame(rows, SCHEMA)).toPandas().set_index("vec_id").sort_index()
    assert found.n_links.tolist() == _linked(x).sum(axis=1).tolist()
    assert set(found.component_id.loc[700:899]) == {700}
    group = x[:700].tolist()
    assert _edges(np.arange(700), _unit(pa.array(group)), 0.95).num_rows <= 700 * LIST


def test_search_finds_most_neighbours(spark):
    x = _vectors()
    rows = [(n, v.tolist(), "") for n, v in enumerate(x)] + _odd_rows()
    found = nearest_by_product(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0").toPandas()
    ids, hits = np.arange(len(x)), 0
    wide = x.astype(np.float64)
    for query, own in found.groupby("query_id"):
        scores = wide @ wide[query]
        scores[query] = -np.inf
        assert own.sort_values("rank")["rank"].tolist() == list(range(1, 21))
        assert own.vec_id.is_unique and np.allclose(own.score, scores[own.vec_id])
        hits += len(set(own.vec_id) & set(np.lexsort((ids, -scores))[:20]))
    assert hits >= 0.9 * 20 * len(x) / 20


def test_search_reads_far_lists_when_near_ones_are_too_few(spark):
    random = np.random.default_rng(4)
    x = np.repeat(np.eye(8)[:5], 200, axis=0) + random.normal(scale=0.01, size=(1_000, 8))
    rows = [(n, v.tolist(), "") for n, v in enumerate(x.astype(np.float32))]
    found = nearest_by_product(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0", count=400).toPandas()
    wide = x.astype(np.float32).astype(np.float64)
    for query, own in found.groupby("query_id"):
        scores = wide @ wide[query]
        scores[query] = -np.inf
        assert set(own.vec_id) == set(np.argsort(-scores)[:400])


def test_lists_grow_with_the_table():
    assert [list_count(n) for n in (0, 800, 20_000, 10**6, 10**12)] == [1, 4, 100, 500, 2_000]
    x = np.random.default_rng(8).normal(size=(5_000, 8))
    index = ListIndex.fit(x, float(np.linalg.norm(x, axis=1).max()), 40)
    row, filed = index.lists_of(x)
    assert set(row) == set(range(len(x))) and set(filed) <= set(range(40))
    # more rows than are held together give the same lists as rows taken alone
    assert [filed[row == at].tolist() for at in (0, 2_500, 4_999)] == [index.lists_of(x[at : at + 1])[1].tolist() for at in (0, 2_500, 4_999)]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_by_product(empty, "vec_id % 20 = 0").count() == 0
    assert near_vector_groups(empty).count() == 0


__all__ = ["spark"]
