"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the one before it kept, and the folder of
the stored tables (for labels). All stages but the last return the columns of the documents.
``run`` writes every stage's result to the shared work folder and reads it back, so that a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import queries
from ledgerflow.llm.near_duplicates import broadcast_few, near_duplicate_groups
from ledgerflow.llm.secret_scan import mask_secrets
from ledgerflow.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject. A null text is judged as an empty one."""
    model = queries.toxicity_model(docs, queries.table(spark, folder, "labels"))
    return docs.where(model.column("text") < queries.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. A null text is judged as an empty one."""
    model = queries.quality_model(docs, queries.table(spark, folder, "labels"))
    return docs.where(model.column("text") >= queries.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id. Ids may repeat or be null."""
    path = work_dir(spark, "numbered")
    # the numbers are stored, so that every later read sees the same ones
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "group_id")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    grouped = rows.select("row", order.alias("order")).join(groups, "row")
    kept = grouped.groupBy("group_id").agg(F.min("order").alias("least")).select("least.row")
    path = work_dir(spark, "copies")
    grouped.select("row").join(kept, "row", "left_anti").write.parquet(path)
    return rows.join(broadcast_few(spark.read.parquet(path)), "row", "left_anti").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets replaced by the secrets' kinds and ``n_chars`` brought up to date."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of the remaining documents lies in the training sequences."""
    return queries.pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; returns the packed pieces."""
    rows = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"pipeline-{name}")
        stage(spark, rows, folder).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
