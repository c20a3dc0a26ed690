"""The live text feed without retransmitted and double-written lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.streaming.common import upsert_batches


def live_line_dedupe(lines: DataFrame, table_path: str, checkpoint: str, silence_minutes: float = 10, available_now: bool = True):
    """Start appending each message (channel and seq) of the feed to a table once.

    A row is left out if its message was received less than ``silence_minutes`` before, passed on or not;
    heard again after a longer silence, it comes again. Of rows received at the same time the first by
    value, then by sent_at (nulls last), counts. Lines must arrive about in order of received_at: those that
    are late by more than ``silence_minutes`` may be dropped. Each micro-batch's rows are written to
    ``table_path/batch_id=N``, overwritten if the batch is replayed.

    Time is cut into spans as long as the silence. Only a message's first row in a span can pass, and only the
    span before it can hold a copy that forbids it. Spark's state store therefore keeps one small row for each
    message and pair of neighbouring spans, until the watermark has passed them.
    """
    silence = round(silence_minutes * 60_000_000)
    spans = F.window("received_at", f"{2 * silence} microseconds", f"{silence} microseconds")
    # one time for all rows of a micro-batch, replayed or not
    batch = F.current_timestamp()
    placed = lines.withWatermark("received_at", f"{silence} microseconds").select("*", spans.alias("spans"), batch.alias("batch"))
    received = F.unix_micros("received_at")
    late_half = received >= F.unix_micros("spans.start") + silence
    row = F.struct("received_at", "value", F.col("sent_at").isNull().alias("unsent"), "sent_at")
    heard = placed.groupBy("spans", "channel", "seq").agg(
        F.min(F.when(late_half, row)).alias("first"),
        F.max(F.when(~late_half, received)).alias("before"),
        F.min(F.when(late_half, F.col("batch"))).alias("since"),
        F.max(F.when(late_half, F.col("batch"))).alias("until"),
    )
    # a span's first row is passed on by the micro-batch that brought it
    new = (F.col("since") == batch) & (F.col("until") == batch)
    silent = F.col("before").isNull() | (F.unix_micros("first.received_at") - F.col("before") >= silence)
    rows = heard.where(new & silent).select("channel", "seq", "first.sent_at", "first.received_at", "first.value")
    writer = rows.writeStream.outputMode("update").foreachBatch(upsert_batches(table_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
