"""Streaming jobs over folders of small invented files, including stops and restarts."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from ledgerflow.operators import branches, totals
from ledgerflow.schema import BRANCH_LINES, TEXT_LINES
from ledgerflow.sources.tables import stream_table
from ledgerflow.streaming import deposits, messages, words
from ledgerflow.streaming.common import latest_by_key, run_until_done
from tests.conftest import tables
from tests.test_branch_rules import GOLDEN

# Invented feed lines: punctuation, an empty line, non-ASCII letters, digits with a point.
FEED = ["To be, or not to be", "", "?!", "...BE!", "Café don't A_b 3.14 Straße"]


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _feed_file(spark, folder, n, values, seq0=0):
    t0 = dt.datetime(2026, 4, 6, 12, 0, 0)
    rows = [("feed-main", seq0 + i, t0, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TEXT_LINES).coalesce(1).write.parquet(os.path.join(folder, f"tmp-{n}"))
    part = [f for f in os.listdir(os.path.join(folder, f"tmp-{n}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, f"tmp-{n}", part), os.path.join(folder, f"text_lines-{n}.parquet"))


def _run_word_count(spark, landing, base):
    q = words.running_word_count(stream_table(spark, landing, "text_lines", max_files_per_trigger=1), f"{base}/out", f"{base}/ckpt")
    run_until_done(q)
    return spark.read.parquet(f"{base}/out")


def test_stream_reads_a_table_stored_as_part_files(spark):
    landing = _scratch()
    t0 = dt.datetime(2026, 4, 6)
    rows = [("feed-main", n, t0, t0, f"line {n}") for n in range(20)]
    table = spark.createDataFrame(rows, TEXT_LINES)
    table.repartition(4).write.parquet(os.path.join(landing, "text_lines.parquet"))
    table.write.parquet(os.path.join(landing, "text_lines_old.parquet"))
    out, checkpoint = os.path.join(landing, "out"), os.path.join(landing, "checkpoint")
    writer = stream_table(spark, landing, "text_lines").writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start(out).awaitTermination(120)
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == list(range(20))


def test_running_word_count_per_occurrence_with_restart(spark):
    landing, base = _scratch(), _scratch()
    _feed_file(spark, landing, 0, FEED[:2])
    _feed_file(spark, landing, 1, FEED[2:4], seq0=2)
    first = _run_word_count(spark, landing, base)
    assert sorted((r.word, r["count"]) for r in first.collect()) == sorted(
        [("to", 1), ("be", 1), ("or", 1), ("not", 1), ("to", 2), ("be", 2), ("be", 3)]
    )
    _feed_file(spark, landing, 2, FEED[4:] + ["to BE"], seq0=4)
    rows = sorted((r.word, r["count"]) for r in _run_word_count(spark, landing, base).collect())
    expected = [("to", 1), ("be", 1), ("or", 1), ("not", 1), ("to", 2), ("be", 2), ("be", 3)]
    expected += [(w, 1) for w in ("caf", "don", "t", "a_b", "3", "14", "stra", "e")] + [("to", 3), ("be", 4)]
    assert rows == sorted(expected)


def test_running_word_count_numbers_every_occurrence(spark):
    folder = tables("sf0.001")
    base = _scratch()
    out = _run_word_count(spark, folder, base)
    got = collections.Counter((r.word, r["count"]) for r in out.collect())
    totals_by_word = {
        r.word: r["count"]
        for r in spark.read.parquet(os.path.join(folder, "text_lines.parquet"))
        .select(F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[A-Za-z0-9_]+"), 0)).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    }
    expected = collections.Counter((w, i) for w, n in totals_by_word.items() for i in range(1, n + 1))
    assert got == expected


def test_occurrence_chunks(spark):
    counts = spark.createDataFrame([("a", 5, 7), ("b", 0, 1)], "word string, before bigint, n bigint")
    rows = sorted(tuple(r) for r in words.occurrence_rows(counts, chunk=3).collect())
    assert rows == sorted([("a", i) for i in range(6, 13)] + [("b", 1)])


def test_activity_periods_with_late_lines_and_restart(spark):
    landing, base, start = _scratch(), _scratch(), dt.datetime(2026, 4, 6, 23, 50)

    def run(rows):
        values = [(channel, 1, None, start + dt.timedelta(seconds=second), "x") for channel, second in rows]
        spark.createDataFrame(values, TEXT_LINES).coalesce(1).write.mode("append").parquet(os.path.join(landing, "text_lines.parquet"))
        run_until_done(words.channel_activity(stream_table(spark, landing, "text_lines"), f"{base}/out", f"{base}/ckpt"))
        found = words.activity_periods(latest_by_key(spark, f"{base}/out", ["channel", "window_start"])).collect()
        return sorted((r.channel, (r.period_start - start).total_seconds(), (r.period_end - start).total_seconds(), r.lines, r.silence_seconds) for r in found)

    # exactly 15 minutes apart is one period, a second more is two
    first = run([("a", 0), ("a", 0), ("a", 900), ("a", 1801.5), ("b", 40)])
    assert first == [("a", 0, 900, 3, 901.5), ("a", 1801.5, 1801.5, 1, None), ("b", 40, 40, 1, None)]
    # late lines close the gap and open a period before all others
    assert run([("a", 1000), ("a", -2000)]) == [("a", -2000, -2000, 1, 2000), ("a", 0, 1801.5, 5, None), ("b", 40, 40, 1, None)]


def test_messages_pass_once_until_a_long_silence(spark):
    landing, base, start = _scratch(), _scratch(), dt.datetime(2026, 4, 6, 12)
    at = lambda minute: start + dt.timedelta(minutes=minute)

    def run(rows):
        values = [("a", seq, None if sent is None else at(sent), at(minute), text) for seq, sent, minute, text in rows]
        spark.createDataFrame(values, TEXT_LINES).coalesce(1).write.mode("append").parquet(os.path.join(landing, "text_lines.parquet"))
        run_until_done(messages.live_line_dedupe(stream_table(spark, landing, "text_lines"), f"{base}/table", f"{base}/ckpt"))
        found = spark.read.parquet(f"{base}/table").collect()
        return sorted((r.seq, (r.received_at - start).total_seconds() / 60, r.value, r.sent_at and (r.sent_at - start).total_seconds() / 60) for r in found)

    # each copy starts the ten minutes anew; of rows received together the first by value and time of sending counts
    first = run([(1, 0, 0, "x"), (1, 0, 9, "x"), (1, 0, 18, "x"), (1, 0, 28, "x"), (2, None, 5, "b"), (2, 4, 5, "b"), (2, 0, 5, "c")])
    assert first == [(1, 0, "x", 0), (1, 28, "x", 0), (2, 5, "b", 4)]
    more = [(1, 0, 37.9, "x"), (2, 0, 40, "b"), (3, 1, 41, "new")]
    second = sorted([*first, (2, 40, "b", 0), (3, 41, "new", 1)])
    assert run(more) == second
    # what was forgotten comes again, and a restart without new lines changes nothing
    assert run([(3, 1, 500, "new")]) == run([]) == sorted([*second, (3, 500, "new", 1)])


def test_messages_over_many_batches_equal_plain_python(spark):
    # invented receptions of 40 messages within two hours, read in three parts; Spark's own aggregate remembers them
    landing, base, start = _scratch(), _scratch(), dt.datetime(2026, 4, 6, 12)
    draw = random.Random(5)
    heard = sorted((draw.randrange(0, 7200, 60), draw.randrange(40)) for _ in range(500))
    expected, last = [], {}
    for second, seq in heard:
        if second - last.get(seq, -600) >= 600:
            expected.append((second, seq))
        last[seq] = second
    middle = [next(at for at, (second, _) in enumerate(heard) if second >= edge) for edge in (2460, 4740)]
    for first, end in zip([0, *middle], [*middle, None]):
        values = [("a", seq, None, start + dt.timedelta(seconds=second), "x") for second, seq in heard[first:end]]
        spark.createDataFrame(values, TEXT_LINES).coalesce(1).write.mode("append").parquet(os.path.join(landing, "text_lines.parquet"))
        query = messages.live_line_dedupe(stream_table(spark, landing, "text_lines"), f"{base}/table", f"{base}/ckpt")
        run_until_done(query)
    found = spark.read.parquet(f"{base}/table").collect()
    assert sorted((int((r.received_at - start).total_seconds()), r.seq) for r in found) == expected
    state = query.lastProgress["stateOperators"][0]
    assert state["operatorName"] == "stateStoreSave"
    # only spans that end after the watermark, which is ten minutes behind, are still remembered
    assert state["numRowsTotal"] <= 40 * 3


def _lines_file(spark, folder, n, values, id0):
    t0 = dt.datetime(2026, 4, 6, 0, 0, 0)
    rows = [(id0 + i, f"f{n}.csv", i + 1, t0 + dt.timedelta(milliseconds=4 * (id0 + i)), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, BRANCH_LINES).coalesce(1).write.parquet(os.path.join(folder, f"tmp-{n}"))
    part = [f for f in os.listdir(os.path.join(folder, f"tmp-{n}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, f"tmp-{n}", part), os.path.join(folder, f"branch_lines-{n}.parquet"))


def test_stream_city_totals_restart_and_index(spark):
    landing, base = _scratch(), _scratch()
    _lines_file(spark, landing, 0, GOLDEN[:5], 0)

    def run():
        q = deposits.stream_city_totals(
            stream_table(spark, landing, "branch_lines", max_files_per_trigger=1), f"{base}/index", f"{base}/ckpt"
        )
        run_until_done(q)
        return deposits.index_city_totals(spark, f"{base}/index")

    run()
    _lines_file(spark, landing, 1, GOLDEN[5:], 5)
    indexed = run()
    summed = indexed.groupBy("city").agg(*[F.sum(f"deposits{y}").alias(f"deposits{y}") for y in range(2010, 2017)])
    assert sorted(tuple(r) for r in summed.collect()) == sorted(
        [("Troy", 11, 22, 33, 44, 55, 66, 77), ("TROY", 1, 1, 1, 1, 1, 1, 1), ("Salem", 0, 5, 5, 5, 5, 5, 5)]
    )
    assert indexed.select("city", "window_start").distinct().count() == indexed.count()


def test_processing_time_totals_conserve_line_totals(spark):
    folder = tables("sf0.001")
    base = _scratch()
    run_until_done(
        deposits.processing_time_city_totals(stream_table(spark, folder, "branch_lines"), f"{base}/o", f"{base}/c")
    )
    windowed = latest_by_key(spark, f"{base}/o", ["city", "window_start"])
    summed = totals.city_deposit_totals(windowed)
    lines = spark.read.parquet(os.path.join(folder, "branch_lines.parquet"))
    direct = totals.city_deposit_totals(branches.drop_invalid_city(branches.parse_branch_lines(lines).filter("is_valid")))
    assert sorted(tuple(r) for r in summed.collect()) == sorted(tuple(r) for r in direct.collect())
    assert windowed.select("window_start").distinct().count() > 1
