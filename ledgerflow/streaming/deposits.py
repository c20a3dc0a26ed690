"""Streaming deposit jobs: windowed city totals into the search index, the raw-line archive,
hourly dashboards, processing-time totals and file-by-file batch totals.

Every job is restartable: sources and sinks keep their progress in a checkpoint
folder, and the sinks are idempotent or exactly-once (file sinks, per-batch
folders overwritten on replay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import branches, documents, totals
from ledgerflow.functions.branch_rules import parse_lines
from ledgerflow.functions.text import tuple_text
from ledgerflow.schema import DEPOSIT_COLS
from ledgerflow.sinks import bulk_index
from ledgerflow.sinks.text import print_lines
from ledgerflow.sources.csv_files import placed_lines, without_first_lines
from ledgerflow.streaming.common import run_until_done, upsert_batches


def _projected(lines: DataFrame, valid_only: bool = False) -> DataFrame:
    parsed = parse_lines(lines.select("arrived_at", "value"), "value")
    if valid_only:
        parsed = parsed.filter(F.col("is_valid"))
    return branches.project_city_deposits(parsed, keep=("arrived_at",))


def stream_city_totals(
    lines: DataFrame,
    index_path: str,
    checkpoint: str,
    window: str = "10 milliseconds",
    watermark: str | None = None,
    index: str = bulk_index.DEFAULT_INDEX,
    doc_type: str | None = None,
    flush: int = 10,
    console: bool = False,
    available_now: bool = True,
):
    """Start the stream job: per-city sums in tumbling windows of ``arrived_at``, upserted into the index.

    ``lines`` is a streaming DataFrame of deposit lines. Invalid lines count as
    the city ``Empty``; cities equal to ``empty`` in any case are dropped before
    the windows are summed, which gives the same rows as filtering after. The
    aggregate runs in ``update`` mode, so every window is emitted, including the
    last; a window that grows in a later micro-batch is re-emitted with its new
    sum and replaces its document (id ``city|window start micros``). Each
    micro-batch's bulk requests land in ``index_path/batch_id=N``, overwritten if
    the batch is replayed. ``watermark`` bounds the window state for endless
    streams; rows behind it are dropped, so leave it unset to keep every line.
    Returns the running query.
    """
    projected = branches.drop_invalid_city(_projected(lines))
    if watermark:
        projected = projected.withWatermark("arrived_at", watermark)
    windowed = totals.windowed_city_totals(projected, "arrived_at", window)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        if console:
            batch.persist()
        docs = documents.city_index_documents(batch)
        bulk_index.write_bulk_requests(docs, f"{index_path}/batch_id={batch_id}", index, doc_type, flush)
        if console:
            print_lines(batch.select(tuple_text(F.col("city"), *[F.col(c) for c in DEPOSIT_COLS])))
            batch.unpersist()

    writer = windowed.writeStream.outputMode("update").foreachBatch(deliver).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def index_city_totals(spark: SparkSession, index_path: str, window: str = "10 milliseconds") -> DataFrame:
    """The windowed city totals held by the index after all delivered batches."""
    docs = bulk_index.index_contents(spark, index_path)
    parsed = documents.parse_city_documents(docs.withColumn("index_name", F.lit(bulk_index.DEFAULT_INDEX)))
    start = F.timestamp_micros(F.substring_index("doc_id", "|", -1).cast("bigint"))
    return parsed.select(
        "city",
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {window}")).alias("window_end"),
        *DEPOSIT_COLS,
    )


def archive_lines(
    lines: DataFrame, path: str, checkpoint: str, available_now: bool = True, max_lines_per_file: int = 200_000
):
    """Start the archive of every raw line (headers and bad lines included) as text files.

    The file sink commits each micro-batch once through its metadata log, so
    after any stops and restarts every input row is archived exactly once.
    Files hold at most ``max_lines_per_file`` lines.
    """
    writer = (
        lines.select("value")
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_lines_per_file)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_city_totals(
    lines: DataFrame, out_path: str, checkpoint: str, window: str = "1 hour", watermark: str | None = None, available_now: bool = True
):
    """Start per-city totals and valid-line counts in tumbling windows of arrival, valid lines only.

    Updated windows land in ``out_path`` through :func:`upsert_batches`.
    """
    valid = _projected(lines, valid_only=True)
    if watermark:
        valid = valid.withWatermark("arrived_at", watermark)
    windowed = totals.windowed_city_totals(valid, "arrived_at", window, count_col="line_count")
    writer = windowed.writeStream.outputMode("update").foreachBatch(upsert_batches(out_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def processing_time_city_totals(
    lines: DataFrame, out_path: str, checkpoint: str, window: str = "10 milliseconds", available_now: bool = True
):
    """Start the original job's windows on processing time: the clock when each line is handled.

    Spark fixes ``current_timestamp()`` for a whole micro-batch, so the executors' clock is
    read for every line. Invalid lines count as ``Empty`` and cities equal to ``empty`` in
    any case are dropped.
    """
    clock = F.timestamp_millis(F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("bigint"))
    projected = branches.drop_invalid_city(_projected(lines)).withColumn("handled_at", clock)
    windowed = totals.windowed_city_totals(projected, "handled_at", window)
    writer = windowed.writeStream.outputMode("update").foreachBatch(upsert_batches(out_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incremental_city_totals(
    spark: SparkSession,
    csv_folder: str,
    totals_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 1_000_000_000,
):
    """Start the batch city totals maintained file by file over a folder of delivered CSV files.

    The file source records every processed file in the checkpoint, so a
    restart reads only new files. Each micro-batch's totals are written by
    themselves, to ``totals_path/batch_id=N``, overwritten if the batch is
    replayed; all of them together are the stored totals. A micro-batch takes new
    files up to ``max_bytes_per_trigger``, so that many small files need few of them,
    or ``max_files_per_trigger`` files if that is given.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    write = upsert_batches(totals_path)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        scanned = branches.validate_branches(branches.csv_scan(without_first_lines(batch)))
        write(totals.city_deposit_totals(branches.project_city_deposits(scanned)), batch_id)

    return (
        placed_lines(reader.text(csv_folder))
        .writeStream.foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stored_city_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The totals of all files that :func:`incremental_city_totals` has processed."""
    return totals.city_deposit_totals(spark.read.parquet(totals_path))


def stream_city_job(
    lines: DataFrame,
    work_folder: str,
    output_path: str | None = None,
    window: str = "10 milliseconds",
    watermark: str | None = None,
    index: str = bulk_index.DEFAULT_INDEX,
    doc_type: str | None = None,
    flush: int = 10,
    available_now: bool = True,
):
    """Start the whole stream job over ``lines``: windowed city totals into the index, and the archive.

    Bulk requests land in ``work_folder/index``; without an output path the
    totals are also printed as tuple lines, and with one every raw line is
    archived there. Each query keeps its own checkpoint under ``work_folder``.
    Returns the started queries.
    """
    queries = [
        stream_city_totals(
            lines,
            f"{work_folder}/index",
            f"{work_folder}/checkpoints/totals",
            window,
            watermark,
            index,
            doc_type,
            flush,
            console=output_path is None,
            available_now=available_now,
        )
    ]
    if output_path:
        queries.append(archive_lines(lines, output_path, f"{work_folder}/checkpoints/archive", available_now))
    return queries


__all__ = [
    "stream_city_job",
    "archive_lines",
    "hourly_city_totals",
    "incremental_city_totals",
    "index_city_totals",
    "processing_time_city_totals",
    "run_until_done",
    "stored_city_totals",
    "stream_city_totals",
]
