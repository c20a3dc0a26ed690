"""Bulk delivery of documents to a search index.

A document becomes two NDJSON lines, an action ``{"index": {"_index": ..., "_id": ...}}``
(with ``_type`` only when a mapping type is configured) and its body. Requests
hold at most ``flush`` documents. Because every action carries the document id,
resending a request overwrites the same documents and changes nothing.

Requests are written by the executors as NDJSON files in which every run of
``2 * flush`` lines is one request (a file holds ``requests_per_file`` requests,
so the file count stays proportional to the data, not to the request count);
or they are handed to a ``sender`` callable on the executors, ``flush``
documents at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import ship_code

DEFAULT_INDEX = "bank-deposits"


def action_line(doc_id: F.Column, index: str, doc_type: str | None = None) -> F.Column:
    meta = [F.lit(index).alias("_index")]
    if doc_type:
        meta.append(F.lit(doc_type).alias("_type"))
    meta.append(doc_id.alias("_id"))
    return F.to_json(F.struct(F.struct(*meta).alias("index")))


def bulk_actions(docs: DataFrame, index: str = DEFAULT_INDEX, doc_type: str | None = None) -> DataFrame:
    """(action, body) per document of ``docs`` (doc_id, body)."""
    return docs.select(action_line(F.col("doc_id"), index, doc_type).alias("action"), F.col("body"))


def write_bulk_requests(
    docs: DataFrame,
    path: str,
    index: str = DEFAULT_INDEX,
    doc_type: str | None = None,
    flush: int = 10,
    mode: str = "overwrite",
    requests_per_file: int = 1000,
) -> None:
    """Write the documents as NDJSON bulk requests of at most ``flush`` documents under ``path``.

    Each file holds at most ``requests_per_file`` requests; request k of a file
    is its lines ``2*flush*k`` to ``2*flush*(k+1) - 1``.
    """
    pairs = bulk_actions(docs, index, doc_type).select(F.concat_ws("\n", "action", "body").alias("value"))
    pairs.write.mode(mode).option("maxRecordsPerFile", flush * requests_per_file).text(path)


def _file_documents(spark: SparkSession, path: str, flush: int, *extra: str) -> DataFrame:
    files = spark.read.text(path, wholetext=True).select(
        *extra,
        F.input_file_name().alias("_lf_file"),
        F.split(F.regexp_replace("value", "\n\\z", ""), "\n").alias("_lf_l"),
    )
    docs = files.select(
        *extra,
        "_lf_file",
        "_lf_l",
        F.explode(F.sequence(F.lit(0), (F.size("_lf_l") / 2).cast("int") - 1)).alias("_lf_k"),
    )
    return docs.select(
        *extra,
        F.xxhash64("_lf_file", F.floor(F.col("_lf_k") / flush)).alias("request"),
        F.get(F.col("_lf_l"), F.col("_lf_k") * 2).alias("action"),
        F.get(F.col("_lf_l"), F.col("_lf_k") * 2 + 1).alias("body"),
    )


def read_bulk_requests(spark: SparkSession, path: str, flush: int = 10) -> DataFrame:
    """Bulk request files read back: (request, action, body), one row per document.

    ``request`` is a 64-bit hash of the file and the request's position in it,
    equal for documents sent together.
    """
    return _file_documents(spark, path, flush)


def send_bulk_requests(
    docs: DataFrame,
    sender: Callable[[str], None],
    index: str = DEFAULT_INDEX,
    doc_type: str | None = None,
    flush: int = 10,
) -> None:
    """Hand NDJSON bulk request bodies of at most ``flush`` documents to ``sender`` on the executors.

    ``sender`` receives the request text (action and body lines, newline
    terminated) and posts it to the index's ``_bulk`` endpoint; it must raise on
    failure so Spark retries the task, which resends the same idempotent requests.
    """
    ship_code(docs.sparkSession)
    actions = bulk_actions(docs, index, doc_type)

    def deliver(rows):
        buf = []
        for row in rows:
            buf.append(f"{row['action']}\n{row['body']}\n")
            if len(buf) == flush:
                sender("".join(buf))
                buf = []
        if buf:
            sender("".join(buf))

    actions.foreachPartition(deliver)


def index_contents(spark: SparkSession, path: str) -> DataFrame:
    """What an index holds after applying, in batch order, the requests under ``path/batch_id=N``.

    A later batch's document replaces an earlier one with the same id.
    """
    docs = _file_documents(spark, path, 1, "batch_id")
    with_id = docs.withColumn("doc_id", F.get_json_object("action", "$.index._id"))
    latest = with_id.groupBy("doc_id").agg(F.max_by("body", "batch_id").alias("body"))
    return latest
