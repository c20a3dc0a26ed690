"""Tables that jobs keep between runs, and the files that they read."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from ledgerflow.schema import BRANCH_LINES
from ledgerflow.streaming.city_index import city_documents, maintain_city_documents
from ledgerflow.streaming.common import run_until_done
from ledgerflow.streaming.deposits import incremental_city_totals
from ledgerflow.streaming.history import maintain_history, stored_history
from ledgerflow.streaming.warehouse import load_warehouse, warehouse_deposits

START = dt.datetime(2026, 4, 6)


def _line(city: str, deposit: int, number: int = 1) -> str:
    return f"Bank,1,Main,{number},01/02/1990,01/02/1991,1 Road,{city},County,ST,12345,1.5,2.5," + ",".join([str(deposit)] * 7)


def _arrived(spark, rows, file="f.csv"):
    """(line_id, minute of arrival, text) as a table of lines of ``file``."""
    values = [(n, file, n, START + dt.timedelta(minutes=minute), text) for n, minute, text in rows]
    return spark.createDataFrame(values, BRANCH_LINES)


def test_a_history_does_not_depend_on_the_order_of_filings(spark, tmp_path):
    filings = [(1, 1, 5), (2, 3, 5), (3, 5, 5), (4, 7, 8), (5, 9, 5)]
    late = [(6, 4, 6), (7, 6, 8)]
    at = lambda minute: START + dt.timedelta(minutes=minute)
    before = [(at(1), at(7), 5), (at(7), at(9), 8), (at(9), None, 5)]
    # one late filing splits the first version, the other starts the second one earlier
    after = [(at(1), at(4), 5), (at(4), at(5), 6), (at(5), at(6), 5), (at(6), at(9), 8), (at(9), None, 5)]
    for name, first, second, expected in (("a", filings, late, before), ("b", late, filings, None)):
        landing, path = str(tmp_path / f"landing-{name}"), str(tmp_path / name)

        def run(rows):
            lines = [(n, minute, _line("Troy", deposit)) for n, minute, deposit in rows] + [(90, 2, _line("Rome", 1, 2)), (91, 2, "x")][: rows is first]
            _arrived(spark, lines).write.mode("append").parquet(landing)
            run_until_done(maintain_history(spark.readStream.schema(BRANCH_LINES).parquet(landing), path))
            found = [(r.branch_number, r.valid_from, r.valid_to, r.deposits2010) for r in stored_history(spark, path).collect()]
            assert (2, at(2), None, 1) in found
            return sorted(row[1:] for row in found if row[0] == 1)

        assert run(first) == (expected or [(at(4), at(6), 6), (at(6), None, 8)])
        assert run(second) == after


def test_city_documents_count_a_branch_once_and_go_with_the_last_one(spark, tmp_path):
    landing, path = str(tmp_path / "landing"), str(tmp_path / "index")

    def run(rows):
        _arrived(spark, rows).write.mode("append").parquet(landing)
        run_until_done(maintain_city_documents(spark.readStream.schema(BRANCH_LINES).parquet(landing), path))
        return {r.city: (r.branches, r.deposits2010) for r in city_documents(spark, path).collect()}

    first = run([(1, 1, _line("Troy", 5)), (2, 1, _line("Troy", 7, 2)), (3, 1, _line("Empty", 9, 3)), (4, 1, _line("", 2, 4)), (5, 1, "x")])
    assert first == {"Troy": (2, 12), "": (1, 2)}
    # one branch moves, a late filing and a line that is read again change nothing
    moved = {"Troy": (1, 7), "Rome": (1, 6), "": (1, 2)}
    assert run([(6, 5, _line("Rome", 6)), (7, 0, _line("Bonn", 50, 2)), (2, 1, _line("Troy", 7, 2))]) == moved
    assert run([(8, 9, _line("Rome", 8, 2))]) == {"Rome": (2, 14), "": (1, 2)}
    assert run([]) == {"Rome": (2, 14), "": (1, 2)}


def test_warehouse_keys_stay_from_load_to_load(spark, tmp_path):
    landing, path = str(tmp_path / "landing"), str(tmp_path / "warehouse")

    def run(rows):
        _arrived(spark, rows).write.mode("append").parquet(landing)
        run_until_done(load_warehouse(spark.readStream.schema(BRANCH_LINES).parquet(landing), path))
        found = warehouse_deposits(spark, path).collect()
        assert len({(r.branch_number, r.year) for r in found}) == len(found)
        keys = {(kind, name): key for r in found for kind, name, key in (("i", r.institution_name, r.institution_key), ("p", r.city, r.place_key), ("b", r.branch_number, r.branch_key))}
        assert len({(kind, key) for (kind, _), key in keys.items()}) == len(keys)
        return {(r.branch_number, r.city, r.deposits) for r in found if r.year == 2013}, keys

    first, keys = run([(1, 1, _line("Troy", 5)), (2, 1, _line("Rome", 7, 2)), (3, 1, _line("", 2, 4)), (5, 1, "x")])
    assert first == {(1, "Troy", 5), (2, "Rome", 7), (4, "", 2)}
    # a branch that moves keeps its key, and so does every name that was known
    second, more = run([(6, 5, _line("Rome", 6)), (7, 5, _line("Bath", 3, 9))])
    assert second == {(1, "Rome", 6), (2, "Rome", 7), (4, "", 2), (9, "Bath", 3)}
    assert {name: more[name] for name in keys if name in more} == {name: key for name, key in keys.items() if name != ("p", "Troy")}
    third, same = run([(8, 9, _line("Troy", 1))])
    assert (1, "Troy", 1) in third and same[("p", "Troy")] == keys[("p", "Troy")]


PRINTING = """
import sys
from ledgerflow.plans.batch_jobs import batch_city_job
from ledgerflow.session import build_session
batch_city_job(build_session("local[2]"), sys.argv[1])
"""
