"""Streaming jobs over the text feed: landing, running word counts, windowed counts, throughput."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerflow.functions.words import word_tokens
from ledgerflow.session import ship_code
from ledgerflow.sinks.text import print_lines
from ledgerflow.streaming.common import upsert_batches

# Occurrence numbers are generated in chunks of this many rows, so a word seen
# billions of times in one micro-batch is spread over many tasks.
CHUNK = 1_000_000


def land_text_lines(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start appending every feed row, unchanged, to a Parquet table (exactly once across restarts)."""
    writer = lines.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) for the words of each batch, so that a frequent word leaves a task as few rows."""
    for batch in batches:
        counts = batch["word"].value_counts()
        yield pa.record_batch({"word": counts.field("values"), "n": counts.field("counts")})


def _add_to_count(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Raise a word's running count; tells what it was before and how often the word occurred since."""
    before = state.get[0] if state.exists else 0
    n = sum(int(frame["n"].sum()) for frame in frames)
    state.update((before + n,))
    yield pd.DataFrame({"word": [key[0]], "before": [before], "n": [n]})


def occurrence_rows(counts: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(word, count) rows that number the occurrences of each word: before + 1 … before + n.

    ``counts`` holds word, before and n, one row per word.
    """
    chunks = counts.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / chunk))).alias("_lf_c"))
    spread = chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism)
    lo = F.col("before") + F.col("_lf_c") * chunk + 1
    hi = F.least(F.col("before") + F.col("n"), F.col("before") + (F.col("_lf_c") + 1) * chunk)
    return spread.select("word", F.explode(F.sequence(lo, hi)).alias("count"))


def running_word_count(lines: DataFrame, out_path: str, checkpoint: str, console: bool = False, available_now: bool = True):
    """Start the running word count: one (word, count so far) row per occurrence.

    Each partition of a micro-batch counts its words, and the running counts live in
    Spark's state store, one per word. The rows land in ``out_path/batch_id=N``, which
    a replay overwrites with the same rows, so restarts neither lose nor repeat any.
    """
    ship_code(lines.sparkSession)
    tokens = lines.select(F.explode(word_tokens(F.col("value"))).alias("word"))
    counts = (
        tokens.mapInArrow(_count_partition, "word string, n bigint")
        .groupBy("word")
        .applyInPandasWithState(
            _add_to_count, "word string, before bigint, n bigint", "total bigint", "update", GroupStateTimeout.NoTimeout
        )
    )

    def number(batch: DataFrame, batch_id: int) -> None:
        rows = f"{out_path}/batch_id={batch_id}"
        occurrence_rows(batch).write.mode("overwrite").parquet(rows)
        if console:
            written = batch.sparkSession.read.parquet(rows)
            print_lines(written.select(F.concat(F.lit("("), "word", F.lit(","), F.col("count").cast("string"), F.lit(")"))))

    writer = counts.writeStream.outputMode("update").foreachBatch(number).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def windowed_word_counts(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    window: str = "1 minute",
    lateness: str = "10 minutes",
    watermark: str | None = None,
    available_now: bool = True,
):
    """Start word counts per tumbling window of sender time, counting lines received in time.

    A line counts when ``received_at`` is at most ``lateness`` after its
    window's end; the test uses the row's own times, so the result does not
    depend on micro-batch boundaries. ``watermark`` (on sender time) bounds
    state for endless streams and should exceed window plus lateness.
    """
    # the window inherits the watermark only if that is set first; without it, no state is ever freed
    timed = lines.withWatermark("sent_at", watermark) if watermark else lines
    stamped = timed.filter(F.col("sent_at").isNotNull()).withColumn("_lf_w", F.window("sent_at", window))
    on_time = stamped.filter(F.col("received_at") <= F.col("_lf_w.end") + F.expr(f"INTERVAL {lateness}"))
    toks = on_time.select("_lf_w", F.explode(word_tokens(F.col("value"))).alias("word"))
    counts = toks.groupBy("_lf_w", "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("_lf_w.start").alias("window_start"), F.col("_lf_w.end").alias("window_end"), "word", "count"
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batches(out_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def channel_throughput(
    lines: DataFrame, out_path: str, checkpoint: str, window: str = "1 minute", watermark: str | None = None, available_now: bool = True
):
    """Start lines, characters and empty lines per channel and minute of receive time."""
    src = lines.withWatermark("received_at", watermark) if watermark else lines
    agg = src.groupBy("channel", F.window("received_at", window).alias("_lf_w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.char_length("value")).cast("bigint").alias("chars"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_lines"),
    )
    out = agg.select("channel", F.col("_lf_w.start").alias("window_start"), "lines", "chars", "empty_lines")
    writer = out.writeStream.outputMode("update").foreachBatch(upsert_batches(out_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def channel_activity(
    lines: DataFrame, out_path: str, checkpoint: str, gap: str = "15 minutes", watermark: str | None = None, available_now: bool = True
):
    """Start watching when each channel is alive: first and last line and number of lines per ``gap`` of receive time.

    Lines within such a window never lie further apart than ``gap``, so windows are all that
    :func:`activity_periods` needs, and a busy channel is counted in every task before it is shuffled.
    Late lines correct their window. ``watermark`` frees the state of old windows for endless
    streams; lines behind it are dropped.
    """
    timed = lines.withWatermark("received_at", watermark) if watermark else lines
    windows = timed.groupBy("channel", F.window("received_at", gap).alias("_lf_w")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("lines")
    )
    rows = windows.select("channel", F.col("_lf_w.start").alias("window_start"), "first", "last", "lines")
    writer = rows.writeStream.outputMode("update").foreachBatch(upsert_batches(out_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def activity_periods(windows: DataFrame, gap: str = "15 minutes") -> DataFrame:
    """The periods in which each channel was alive, from the windows of :func:`channel_activity` with the same ``gap``.

    A period ends where the next line comes more than ``gap`` later. silence_seconds is how long the
    channel then fell silent, null for its last period. There is one row per channel and window to sort here.
    """
    ordered = Window.partitionBy("channel").orderBy("first")
    opens = F.coalesce(F.col("first") > F.lag("last").over(ordered) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = windows.withColumn("opens", opens).withColumn("period", F.sum(F.col("opens").cast("int")).over(ordered))
    periods = numbered.groupBy("channel", "period").agg(
        F.min("first").alias("period_start"), F.max("last").alias("period_end"), F.sum("lines").alias("lines")
    )
    following = F.lead("period_start").over(Window.partitionBy("channel").orderBy("period_start"))
    silence = (F.unix_micros(following) - F.unix_micros("period_end")) / 1e6
    return periods.select("channel", "period_start", "period_end", "lines", silence.alias("silence_seconds"))


def word_count_job(lines: DataFrame, work_folder: str, available_now: bool = False):
    """Start the live word count over a line feed (socket or folder), printing every updated count.

    Emitted rows also land in ``work_folder/out``; the running counts and the
    stream's progress live in ``work_folder/checkpoint``.
    """
    return running_word_count(lines, f"{work_folder}/out", f"{work_folder}/checkpoint", console=True, available_now=available_now)
