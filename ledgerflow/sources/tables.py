"""Readers for the service's tables, as batch or streaming DataFrames.

A table lives in a folder as ``<name>.parquet`` (one file or a folder of part
files). Batch reads let Spark push filters and column pruning into the Parquet
scan. Streaming reads watch the folder for new files of the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.schema import BRANCH_LINES, CITY_DOCS, TEXT_LINES

SCHEMAS = {"branch_lines": BRANCH_LINES, "text_lines": TEXT_LINES, "city_docs": CITY_DOCS}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its input has fewer partitions.

    A table stored as one large row group is read by one task, and the line
    parsers are CPU work; spreading it keeps every core busy. A table of many
    files already has more partitions than cores and is returned unchanged, so
    no shuffle is added at scale. The partition count comes from planning only.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``, spread over the cores when it is narrow.

    The service's tables are read with their declared schema, so planning a
    query never runs a job to infer it from the files' footers.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return spread(reader.parquet(table_path(folder, name)))


def branch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of delivered deposit files: line_id, source_file, line_no, arrived_at, value."""
    return read_table(spark, folder, "branch_lines")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the live text feed: channel, seq, sent_at, received_at, value."""
    return read_table(spark, folder, "text_lines")


def city_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents stored in the deposits search index."""
    return read_table(spark, folder, "city_docs")


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    spread_to: int | None = None,
) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` in ``folder``.

    The table is a file ``<name>.parquet``, files ``<name>-<n>.parquet``, or a folder
    of part files under either name. Files that land later are picked up by the next
    micro-batch. ``spread_to`` round-robins each
    micro-batch over that many partitions: worth it when micro-batches hold a
    few large files (one task per row group) and the work after the read is
    CPU-heavy parsing; a stream of many files is already spread.
    """
    schema = schema or SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(os.path.join(folder, f"{name}{{.parquet,-*.parquet}}"))
    return stream.repartition(spread_to) if spread_to else stream
