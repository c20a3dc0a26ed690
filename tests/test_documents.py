"""Index documents against plain-Python restatements of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import re

import pandas as pd
from ledgerflow.plans import deposit_queries
from tests.conftest import tables

DEPOSITS = [f"deposits{y}" for y in range(2010, 2017)]
INT64 = (-(1 << 63), (1 << 63) - 1)


def _py_parse(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    city = obj.get("city")
    if not isinstance(city, str):
        return "incomplete", None
    values = []
    for key in DEPOSITS:
        v = obj.get(key)
        if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v) and INT64[0] <= int(v) <= INT64[1]:
            values.append(int(v))
        elif isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]:
            values.append(v)
        else:
            return "incomplete", None
    return "ok", (city, *values)


def _docs(scale):
    return pd.read_parquet(os.path.join(tables(scale), "city_docs.parquet"))


def _canon(body):
    try:
        return "j:" + json.dumps(json.loads(body), sort_keys=True, separators=(",", ":"))
    except ValueError:
        return "t:" + body


def _py_dedupe(df):
    groups = collections.defaultdict(list)
    for row in df.itertuples():
        ws = None if pd.isna(row.window_start) else row.window_start
        groups[(row.index_name, ws, _canon(row.body))].append(row)
    out = {}
    for members in groups.values():
        first = min(members, key=lambda r: (r.indexed_at, r.doc_id))
        out[first.doc_id] = len(members)
    return out


def test_raw_documents_keep_every_character(spark):
    folder = tables("odd")
    raw = pd.read_parquet(os.path.join(folder, "branch_lines.parquet")).set_index("line_id")["value"].to_dict()
    got = {r.line_id: json.loads(r.body) for r in deposit_queries.raw_index_documents(spark, folder).collect()}
    assert got == {k: {"data": v} for k, v in raw.items()}


def test_sender_receives_bounded_idempotent_requests(spark, tmp_path):
    # The sender here stands in for an index endpoint: it stores each request body in a file.
    from ledgerflow.sinks.bulk_index import send_bulk_requests

    docs = spark.createDataFrame([(f"c{i}|0", json.dumps({"city": f"c{i}"})) for i in range(35)], "doc_id string, body string")
    out = tmp_path / "sent"
    out.mkdir()

    def sender(text, folder=str(out)):
        import uuid

        with open(os.path.join(folder, uuid.uuid4().hex), "w") as fh:
            fh.write(text)

    send_bulk_requests(docs.repartition(2), sender, doc_type="deposits-bycity", flush=10)
    bodies = [open(out / name).read() for name in os.listdir(out)]
    lines = [line for body in bodies for line in body.splitlines()]
    assert all(len(body.splitlines()) <= 20 for body in bodies)
    actions = [json.loads(line) for line in lines[0::2]]
    assert sorted(a["index"]["_id"] for a in actions) == sorted(f"c{i}|0" for i in range(35))
    assert all(a["index"]["_type"] == "deposits-bycity" for a in actions)
