"""Named streaming queries: each runs its stream over the tables folder to completion
(``availableNow``) with its checkpoint and output in a fresh folder under the
session's shared checkpoint folder, then returns the delivered result read back.

The tables folder holds each table as one large file, so micro-batches are
spread over the session's cores before parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import work_dir
from ledgerflow.sinks.text import read_lines_exact
from ledgerflow.sources import tables
from ledgerflow.streaming import deposits, messages, words
from ledgerflow.streaming.common import latest_by_key, run_until_done


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.stream_table(spark, folder, name, spread_to=spark.sparkContext.defaultParallelism)


def stream_city_totals(spark: SparkSession, folder: str, window: str = "10 milliseconds") -> DataFrame:
    """Run the deposit stream into the index, printing the totals; return the windowed totals the index holds."""
    base = work_dir(spark, "stream_city_totals")
    q = deposits.stream_city_totals(_stream(spark, folder, "branch_lines"), f"{base}/index", f"{base}/checkpoint", window, console=True)
    run_until_done(q)
    return deposits.index_city_totals(spark, f"{base}/index", window)


def stream_line_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every raw deposit line as text; return the archive read back."""
    base = work_dir(spark, "stream_line_archive")
    run_until_done(deposits.archive_lines(_stream(spark, folder, "branch_lines"), f"{base}/archive", f"{base}/checkpoint"))
    return read_lines_exact(spark, f"{base}/archive")


def hourly_city_totals(spark: SparkSession, folder: str, window: str = "1 hour") -> DataFrame:
    base = work_dir(spark, "hourly_city_totals")
    q = deposits.hourly_city_totals(_stream(spark, folder, "branch_lines"), f"{base}/out", f"{base}/checkpoint", window)
    run_until_done(q)
    return latest_by_key(spark, f"{base}/out", ["city", "window_start"])


def processing_time_city_totals(spark: SparkSession, folder: str, window: str = "10 milliseconds") -> DataFrame:
    base = work_dir(spark, "processing_time_city_totals")
    q = deposits.processing_time_city_totals(_stream(spark, folder, "branch_lines"), f"{base}/out", f"{base}/checkpoint", window)
    run_until_done(q)
    return latest_by_key(spark, f"{base}/out", ["city", "window_start"])


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Run the running word count over the feed, printing every emitted (word, count) row; return them all."""
    base = work_dir(spark, "running_word_count")
    q = words.running_word_count(_stream(spark, folder, "text_lines"), f"{base}/out", f"{base}/checkpoint", console=True)
    run_until_done(q)
    return spark.read.parquet(f"{base}/out").select("word", "count")


def text_line_landing(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "text_line_landing")
    run_until_done(words.land_text_lines(_stream(spark, folder, "text_lines"), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def windowed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "windowed_word_counts")
    run_until_done(words.windowed_word_counts(_stream(spark, folder, "text_lines"), f"{base}/out", f"{base}/checkpoint"))
    return latest_by_key(spark, f"{base}/out", ["window_start", "word"])


def channel_throughput(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "channel_throughput")
    run_until_done(words.channel_throughput(_stream(spark, folder, "text_lines"), f"{base}/out", f"{base}/checkpoint"))
    return latest_by_key(spark, f"{base}/out", ["channel", "window_start"])


def channel_activity_periods(spark: SparkSession, folder: str, gap: str = "15 minutes") -> DataFrame:
    """When each channel of the feed was alive, and how long it was silent afterwards."""
    base = work_dir(spark, "channel_activity")
    run_until_done(words.channel_activity(_stream(spark, folder, "text_lines"), f"{base}/out", f"{base}/checkpoint", gap))
    return words.activity_periods(latest_by_key(spark, f"{base}/out", ["channel", "window_start"]), gap)


def live_line_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's table without lines that repeat a message received less than ten minutes before."""
    base = work_dir(spark, "live_line_dedupe")
    run_until_done(messages.live_line_dedupe(_stream(spark, folder, "text_lines"), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").drop("batch_id")
