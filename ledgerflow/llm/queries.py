"""The operators of this package applied to the stored tables.

Every function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet`` or ``embeddings.parquet``. Tokenizer files are looked for in the
folder that the environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_tokens, merge_queue, near_duplicates, near_vectors, packing, posting_lists, quality, secret_scan, sharding, token_files, toxicity
from ledgerflow.llm.labelled import fold_is
from ledgerflow.session import work_dir

SHARDS = [f"shard-{n:03d}" for n in range(64)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = byte_tokens.encode_documents(table(spark, folder, "documents"), ranks)
    return byte_tokens.decode_documents(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def merged_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids, merged by rank with a priority queue, and of the text decoded from them."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizers)
    encoded = merge_queue.encode_merged(table(spark, folder, "documents"), tokenizer)
    return merge_queue.decode_merged(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_table(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of ``docs`` lies in sequences of 1024 tokens; id 0 ends a document.

    The rank file holds the vocabulary of ``byte_bpe_50k.json``, and gives the same ids faster.
    """
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_table(table(spark, folder, "documents"))


# A text that scores this much belongs to the class: toxic, or of good quality.
THRESHOLD = 0.3


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Trained without the labels of every fourth document, which are kept for evaluation."""
    return toxicity.train_toxicity(docs, labels, ~fold_is("doc_id", 4, 2))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fitted without the labels of every fifth document, which are kept for evaluation."""
    return quality.train_quality(docs, labels, ~fold_is("doc_id", 5, 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    return _scored(docs, fold_is("doc_id", 4, 2), model.column("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs = table(spark, folder, "documents")
    model = quality_model(docs, table(spark, folder, "labels"))
    return _scored(docs, fold_is("doc_id", 5, 0), model.column("text"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: where those of all rules lie, and how many the base rules find."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    kinds = [rule.name for rule in secret_scan.BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and which one of each group stays."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    return posting_lists.nearest_by_product(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links between near-duplicate embeddings, and the groups that they form."""
    return near_vectors.near_vector_groups(table(spark, folder, "embeddings"))


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents' ids written to token files, and what the files hold for each document."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizers)
    files = work_dir(spark, "token_files")
    manifest = token_files.write_token_files(table(spark, folder, "documents"), tokenizer, 2, files)
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, by its id."""
    return sharding.place(table(spark, folder, "documents"), ["doc_id"], SHARDS)
