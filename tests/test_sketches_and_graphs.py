"""Approximate queries within their error bounds; entity links and geo clusters against brute force."""

from __future__ import annotations

import math
import os
import random
import struct

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from ledgerflow.operators import branches
from ledgerflow.plans import quality_queries, register_queries
from tests.conftest import tables


def _valid_lines(spark, folder):
    lines = spark.read.parquet(os.path.join(folder, "branch_lines.parquet"))
    return branches.parse_branch_lines(lines).filter("is_valid")


def test_distinct_cities_within_five_percent(spark):
    folder = tables("sf0.01")
    exact = {r.state: r.n for r in _valid_lines(spark, folder).groupBy("state").agg(F.count_distinct("city").alias("n")).collect()}
    approx = {r.state: r.cities for r in quality_queries.distinct_cities_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return ranks and any(abs(r - target) <= slack for r in ranks)


def test_deposit_quantiles_ranks(spark):
    folder = tables("sf0.01")
    reg = register_queries.branch_register_upsert(spark, folder).select("state", "deposits2016").toPandas()
    got = register_queries.deposit_quantiles_by_state_approx(spark, folder).collect()
    assert {r.state for r in got} == set(reg.state)
    for r in got:
        values = reg[reg.state == r.state].deposits2016.tolist()
        assert r.branches == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (r.state, q, v)


def _norm(s):
    s = s.strip(" ")
    if len(s) >= 2 and s.startswith('"') and s.endswith('"'):
        s = s[1:-1]
    return s.lower()


def test_entity_links_match_union_find(spark):
    folder = tables("sf0.01")
    rows = _valid_lines(spark, folder).select("line_id", "institution_name", "branch_number", "street_address", "zip_code").collect()
    parent = {r.line_id: r.line_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in rows:
        keys = [("k1", _norm(r.institution_name), r.branch_number)]
        if r.street_address.strip(" ") != "":
            keys.append(("k2", _norm(r.street_address), r.zip_code))
        for k in keys:
            if k in first:
                union(first[k], r.line_id)
            else:
                first[k] = r.line_id
    want = {lid: find(lid) for lid in parent}
    got = {r.line_id: r.entity_id for r in quality_queries.branch_entity_links(spark, folder).collect()}
    assert got == want


def test_geo_clusters_gather_around_the_fullest_cells(spark):
    out = register_queries.branch_geo_clusters(spark, tables("sf0.01"), 0.5).toPandas()
    out["cell"] = [(math.floor(a / 0.5), math.floor(b / 0.5)) for a, b in zip(out.latitude, out.longitude)]
    branches_in = out.groupby("cell").size().to_dict()

    def fullest(cell):
        around = [(cell[0] + i, cell[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        return min((c for c in around if c in branches_in), key=lambda c: (-branches_in[c], c))

    centre = out.cell.map(fullest)
    assert (out.groupby("cluster_id").size().sort_values().to_numpy() == centre.value_counts().sort_values().to_numpy()).all()
    for _, cluster in out.assign(centre=centre).groupby("cluster_id"):
        assert cluster.centre.nunique() == 1
        assert (cluster.cluster_branches == len(cluster)).all()
        assert (cluster.cluster_deposits2016 == cluster.cluster_deposits2016.iloc[0]).all()
        assert math.isclose(cluster.cluster_latitude.iloc[0], cluster.latitude.mean(), rel_tol=1e-6)
