"""Training rows for the text classifiers: a bounded, repeatable sample of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_is(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to ``fold``: the crc32 of its id, as text, modulo ``folds``. False without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def first_by_hash(rows: DataFrame, count: int) -> DataFrame:
    """At most ``count`` rows, taken in the order of a hash of doc_id: a random sample that stays the same."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)


def labelled_ids(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and ``label`` (0 or 1). Rows without either are left out; of contradicting labels 1 counts."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))


def texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts of ``chosen`` documents with its columns. ``chosen`` has a bounded number of rows and is broadcast."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
