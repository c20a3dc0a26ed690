"""Bucketed ordered scans against brute force, with one key spread over many buckets."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.operators.ordered import min_after_in_key, previous_in_key
from ledgerflow.operators.register import change_history


def _rows(n_hot=400, seed=3):
    # Invented filings: one hot branch spanning many hours, a few small ones, tied arrival times.
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 4, 6)
    rows = []
    line_id = 0
    for key, n in (("hot", n_hot), ("a", 5), ("b", 1)):
        for _ in range(n):
            line_id += 1
            t = t0 + dt.timedelta(minutes=rng.randrange(0, 60 * 30))
            rows.append((key, 1, t, line_id, rng.choice([1, 2, 3])))
    return rows


def test_previous_and_next_in_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, b int, t timestamp, line_id bigint, d bigint")
    got_prev = previous_in_key(df, ["k", "b"], ["t", "line_id"], ["d", "line_id"], F.date_trunc("hour", "t"), "p")
    got_next = previous_in_key(df, ["k", "b"], ["t", "line_id"], ["line_id"], F.date_trunc("hour", "t"), "n", reverse=True)
    prev = {r.line_id: (r.p.line_id if r.p else None) for r in got_prev.collect()}
    nxt = {r.line_id: (r.n.line_id if r.n else None) for r in got_next.collect()}
    by_key = {}
    for k, _, t, lid, _ in rows:
        by_key.setdefault(k, []).append((t, lid))
    for seq in by_key.values():
        seq.sort()
        for i, (_, lid) in enumerate(seq):
            assert prev[lid] == (seq[i - 1][1] if i else None)
            assert nxt[lid] == (seq[i + 1][1] if i + 1 < len(seq) else None)


def test_min_after_in_key(spark):
    rows = [("f", i, dt.datetime(2026, 4, 6) + dt.timedelta(seconds=random.Random(i).randrange(500))) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "f string, n int, t timestamp")
    got = {r.n: r.m for r in min_after_in_key(df, ["f"], "n", "t", 7, "m").collect()}
    for _, n, _ in rows:
        later = [t for _, m, t in rows if m > n]
        assert got[n] == (min(later) if later else None)


def test_change_history_versions(spark):
    rows = _rows(n_hot=200, seed=5)
    df = spark.createDataFrame(
        [(k, b, t, lid, *([d] * 7)) for k, b, t, lid, d in rows],
        "institution_name string, branch_number int, arrived_at timestamp, line_id bigint, "
        + ", ".join(f"deposits{y} bigint" for y in range(2010, 2017)),
    )
    got = sorted((r.institution_name, r.valid_from, r.valid_to, r.deposits2010) for r in change_history(df).collect())
    want = []
    for key in ("hot", "a", "b"):
        seq = sorted((t, lid, d) for k, _, t, lid, d in rows if k == key)
        opens = [(t, d) for i, (t, _, d) in enumerate(seq) if i == 0 or d != seq[i - 1][2]]
        for i, (t, d) in enumerate(opens):
            want.append((key, t, opens[i + 1][0] if i + 1 < len(opens) else None, d))
    assert sorted(got, key=str) == sorted(want, key=str)
