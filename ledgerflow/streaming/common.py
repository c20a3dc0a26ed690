"""Running streams to completion and keyed upsert sinks for aggregated streams.

An aggregated stream in ``update`` mode emits, per micro-batch, the new value of
every key it touched. :func:`upsert_batches` lands each micro-batch in its own
``batch_id=N`` folder, overwritten if the batch is replayed after a failure, so
delivery is idempotent; :func:`latest_by_key` gives the final table, the value
from the latest batch per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc


def upsert_batches(path: str):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N`` (replays overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Final table of an upsert log: for each key, the row of the latest batch."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c != "batch_id"]
    rows = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_lf_r"))
    return rows.select(*[F.col(f"_lf_r.{c}").alias(c) for c in cols])
