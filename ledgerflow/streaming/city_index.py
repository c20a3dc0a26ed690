"""One search document per city, kept current while branch filings arrive.

A branch counts once, by its latest filing. A new filing therefore takes the branch's deposits out of the city
that they were in and puts them where it says, instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import branches, register
from ledgerflow.schema import DEPOSIT_COLS
from ledgerflow.streaming.common import latest_by_key, upsert_batches

TOTALS = ("branches", *DEPOSIT_COLS)


def maintain_city_documents(lines: DataFrame, path: str):
    """Start keeping the documents at ``path`` current; stops when all present lines are read.

    Spark's state store holds each branch's latest filing. A micro-batch works out anew the cities that its
    branches lie in or have left, and writes their documents, without totals for a city that has no branch
    any more. The folder holds the stream's checkpoint too, so a rerun continues where the last one stopped.
    """
    spark = lines.sparkSession
    latest = register.latest_filings(register.valid_filings(lines), columns=("city", *DEPOSIT_COLS)).drop("filings")
    place, publish = upsert_batches(f"{path}/branches"), upsert_batches(f"{path}/documents")

    def update(batch: DataFrame, batch_id: int) -> None:
        place(batch, batch_id)
        # later batches exist only while this one is replayed
        known = spark.read.parquet(f"{path}/branches").where(F.col("batch_id") <= batch_id)
        changed = known.where(F.col("batch_id") == batch_id).select(*register.KEY)
        cities = known.join(changed, [*register.KEY], "left_semi").select("city").distinct()
        now = known.groupBy(*register.KEY).agg(F.max_by(F.struct("city", *DEPOSIT_COLS), "batch_id").alias("now")).select("now.*")
        totals = now.join(cities, "city", "left_semi").groupBy("city").agg(
            F.count(F.lit(1)).alias("branches"), *[F.sum(c).alias(c) for c in DEPOSIT_COLS]
        )
        publish(cities.join(totals, "city", "left"), batch_id)

    return latest.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", f"{path}/checkpoint").trigger(availableNow=True).start()


def city_documents(spark: SparkSession, path: str) -> DataFrame:
    """The current documents: city (the id), the number of its branches and their deposits, without cities called empty."""
    held = latest_by_key(spark, f"{path}/documents", ["city"]).where("branches is not null")
    return branches.drop_invalid_city(held).select("city", *TOTALS)
