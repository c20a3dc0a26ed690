"""File-system helpers for the shared storage behind a session (any Hadoop file system)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def routed(rows: DataFrame, path: str, by: str = "status") -> DataFrame:
    """Write ``rows`` as one table for each value of ``by``, ``path/<by>=<value>``, in one pass; return all of them read back."""
    rows.write.partitionBy(by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; callers pass only folders they created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
