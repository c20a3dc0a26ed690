"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from tests.conftest import spark, tables


SCHEMA = "doc_id long, text string, n_chars long, row long, _row string"


def _docs(spark, rows):
    return spark.createDataFrame([(doc_id, text, -1, 7, "mine") for doc_id, text in rows], SCHEMA)


def _kept(docs) -> list[tuple]:
    return sorted(tuple(row)[:2] for row in docs.collect())


def test_one_row_of_each_group_stays(spark):
    copied, unique, repeated = ("".join(f"{word}{n} " for n in range(30)) for word in ("river", "stone", "cloud"))
    rows = [(1, copied), (2, copied), (2, unique), (3, repeated), (3, repeated), (None, repeated)]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.schema == docs.schema and _kept(kept) == [(1, copied), (2, unique), (3, repeated)]
    assert {row._row for row in kept.collect()} == {"mine"}
    assert corpus_pipeline.drop_copies(spark, docs.limit(0), "").isEmpty()


def test_secrets_are_hidden_and_lengths_follow(spark):
    # a made-up credential
    found = corpus_pipeline.hide_secrets(spark, _docs(spark, [(1, "so token=abcdef1 x"), (2, None)]), "").collect()
    assert [(row.text, row.n_chars) for row in found] == [("so [assign] x", 13), (None, None)]


def _stage(spark, folder, stage, kinds: list[str], label: str) -> tuple[int, int]:
    """How many of 500 sound and of 100 bad invented texts ``stage`` keeps; a kind is the words of a text."""
    random = Random(5)
    texts = {n: " ".join(random.choices(kinds[n % 6 == 1].split(), k=random.randint(20, 60))) + "." for n in range(600)}
    bad = label == "toxic"
    labels = [(n, int((n % 6 == 1) == bad)) for n in texts]
    spark.createDataFrame(labels, f"doc_id long, {label} int").write.parquet(f"{folder}/labels.parquet")
    kept = [row.doc_id for row in stage(spark, _docs(spark, texts.items()), folder).collect()]
    return sum(n % 6 != 1 for n in kept), sum(n % 6 == 1 for n in kept)


def test_toxic_documents_go_and_clean_ones_stay(spark, tmp_path):
    kinds = ["meadow lantern harbour quiet letter window", "meadow lantern vile scum filth loathe despise"]
    sound, toxic = _stage(spark, str(tmp_path), corpus_pipeline.drop_toxic, kinds, "toxic")
    assert sound >= 495 and toxic <= 5


def test_poor_documents_go_and_good_ones_stay(spark, tmp_path):
    kinds = ["The meadow lay quiet, and letters came by the harbour", "$$$ 0x00 >>> ### 1234567 CLICK!!! @@@"]
    sound, poor = _stage(spark, str(tmp_path), corpus_pipeline.drop_poor, kinds, "quality")
    assert sound >= 495 and poor <= 5


def test_all_stages_in_a_row(spark):
    folder = tables("sf0.001")
    pieces = corpus_pipeline.run(spark, folder)
    known = spark.read.parquet(f"{folder}/documents.parquet")
    assert pieces.select("doc_id").distinct().count() > known.count() / 2
    assert pieces.join(known, "doc_id", "left_anti").isEmpty()
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").isEmpty()


__all__ = ["spark"]
