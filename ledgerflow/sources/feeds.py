"""Live line feeds as streaming DataFrames with one column, ``value``.

A socket feed is one TCP connection that cannot replay, so it suits a single
small feed or a demo; a watched folder of text files is the form that scales
and survives restarts, because the file source records what it has read in the
query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from ``host:port`` as a TCP client (newline-delimited text)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def folder_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that land in ``path``, each file read once."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text file or folder ``path`` as a stream that ends when the files are read."""
    return spark.readStream.text(path)
