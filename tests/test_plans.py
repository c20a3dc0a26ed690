"""Physical plan shape of the batch job and of the main aggregates."""

from __future__ import annotations

import os
import tempfile

from ledgerflow.plans import deposit_queries, register_queries
from ledgerflow.sources.feeds import folder_lines
from ledgerflow.streaming import deposits, words
from ledgerflow.streaming.common import run_until_done
from tests.conftest import tables
from tests.test_branch_rules import GOLDEN


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_path_totals_partially_aggregate(spark):
    plan = _plan(deposit_queries.line_path_city_totals(spark, tables("sf0.01")))
    assert "partial_sum" in plan and plan.count("Exchange hashpartitioning") == 1


def test_jobs_over_text_folders(spark):
    feed, work, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    with open(os.path.join(feed, "a.txt"), "w") as fh:
        fh.write("\n".join(GOLDEN) + "\n")
    lines = folder_lines(spark, feed).selectExpr("current_timestamp() AS arrived_at", "value")
    for q in deposits.stream_city_job(lines, work, output_path=os.path.join(out, "archive")):
        run_until_done(q)
    archived = spark.read.text(os.path.join(out, "archive")).count()
    assert archived == len(GOLDEN)
    q = words.word_count_job(folder_lines(spark, feed), os.path.join(work, "words"), available_now=True)
    run_until_done(q)
    assert spark.read.parquet(os.path.join(work, "words", "out")).filter("word = 'acme'").count() == len(GOLDEN) - 1


def test_windowed_totals_read_the_lines_once(spark):
    plan = _plan(deposit_queries.windowed_city_totals(spark, tables("sf0.01")))
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 1


def test_first_lines_are_found_without_moving_the_text(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rejects = deposit_queries.csv_scan_rejects(spark, tables("sf0.01"))
        join = next(line for line in _plan(rejects).splitlines() if "Join" in line)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "source_file" in join and "line_no" in join


def test_scanned_fields_are_converted_once(spark):
    totals = deposit_queries.merge_city_deposits(spark, tables("sf0.01"))
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    # the branch number, two coordinates and seven deposits
    assert plan.count("try_cast(") == 10


def test_register_reports_shuffle_only_what_they_read(spark):
    plan = _plan(register_queries.city_deposit_growth(spark, tables("sf0.01")))
    merged = next(line for line in plan.splitlines() if "partial_max_by" in line)
    assert "deposits2016" in merged and "deposits2012" not in merged and "street_address" not in merged
