"""The deposit history of every branch as a stored table that filings are merged into in any order.

A late filing can split a version, start it earlier or close it, so versions alone are not enough: the table's
folder also keeps what was filed when. Each micro-batch works out anew the versions of the branches that it
names, and these replace the branches' earlier ones. All other branches are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import register
from ledgerflow.schema import DEPOSIT_COLS
from ledgerflow.streaming.common import upsert_batches


def maintain_history(lines: DataFrame, path: str):
    """Start merging arriving lines into the history at ``path``; stops when all present lines are merged.

    The folder holds the stream's checkpoint too, so a rerun continues where the last one stopped. A
    replayed micro-batch writes the same rows again.
    """
    spark = lines.sparkSession
    file, publish = upsert_batches(f"{path}/filings"), upsert_batches(f"{path}/versions")

    def merge(batch: DataFrame, batch_id: int) -> None:
        filings = register.valid_filings(batch).select(*register.KEY, "arrived_at", "line_id", *DEPOSIT_COLS)
        file(filings, batch_id)
        known = spark.read.parquet(f"{path}/filings").where(F.col("batch_id") <= batch_id)
        named = known.where(F.col("batch_id") == batch_id).select(*register.KEY).distinct()
        publish(register.change_history(known.join(named, [*register.KEY], "left_semi")), batch_id)

    return lines.writeStream.foreachBatch(merge).option("checkpointLocation", f"{path}/checkpoint").trigger(availableNow=True).start()


def stored_history(spark: SparkSession, path: str) -> DataFrame:
    """The versions of every branch: key, valid_from, valid_to (null for the current one) and deposits."""
    versions = spark.read.parquet(f"{path}/versions")
    latest = versions.groupBy(*register.KEY).agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, [*register.KEY, "batch_id"]).drop("batch_id")
