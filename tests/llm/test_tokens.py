"""Tokenizing, packing and token files against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerflow.llm import byte_tokens, merge_queue, packing, token_files
from ledgerflow.llm.distinct_pieces import word_encoder
from ledgerflow.session import work_dir
from tests.conftest import spark

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
# Invented texts: empty, null, repeated, long, and with rare characters.
TEXTS = [
    (3, "It's  a test.\n\nOf word's 'll and 123!"),
    (1, ""),
    (2, None),
    (2, "a second row with the same id"),
    (None, "no id"),
    (7, "naïve café – 東京 　 ß x é <|endoftext|>"),
    (5, "word " * 30_000),
    (6, "x" * 70_000 + " " * 60_000 + "\ty"),
]


def _docs(spark, rows=TEXTS):
    extra = [(doc_id, text, "mine", 1.0) for doc_id, text in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, ids string, n_tokens double")


def _library(name: str):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_round_trip(spark):
    rows = byte_tokens.decode_documents(byte_tokens.encode_documents(_docs(spark), RANKS), RANKS).collect()
    whole = tiktoken.Encoding("whole", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=byte_tokens.load_encoding(RANKS)._mergeable_ranks, special_tokens={})
    assert len(rows) == len(TEXTS)
    for row, (doc_id, text) in zip(rows, TEXTS):
        assert row.doc_id == doc_id and bytes(row.decoded).decode() == (text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(text or "")


def test_white_space_beyond_the_splitter():
    encoding = byte_tokens.load_encoding(RANKS)
    text = "a" + " " * 1_000_000 + "b"
    assert encoding.decode(byte_tokens.encode_text(encoding, text)) == text


@pytest.mark.parametrize("tokens", [1, 15, 16, 31, 47, 520, 1023, 1024, 1025, 5000])
def test_piece_lengths(tokens):
    lengths = packing.piece_lengths(tokens)
    assert sum(lengths) == tokens
    assert tokens < packing.LEAST_PIECE or min(lengths) >= packing.LEAST_PIECE or tokens % 1024 < packing.LEAST_PIECE


def test_packing_holds_every_id_once(spark):
    pieces = packing.pack_documents(_docs(spark), RANKS, end_id=0).toPandas()
    encode = _library("byte_bpe_50k.json")
    expected = sorted(tuple([*encode(text), 0]) for _, text in TEXTS)
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 1024
    found = []
    keyed = pieces.fillna({"doc_id": -1})
    for _, parts in keyed.groupby(["doc_id", "doc_tokens"]):
        parts = parts.sort_values("start")
        found.append(tuple(np.frombuffer(b"".join(map(bytes, parts.ids)), "<u4").tolist()))
    assert sorted(found) == expected


def test_token_files_read_back(spark):
    folder = work_dir(spark, "test_token_files")
    tokenizer = os.path.join(FOLDER, "word_bpe_49k.json")
    manifest = token_files.write_token_files(_docs(spark), tokenizer, 2, folder)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda row: row.start)
    encode = _library("word_bpe_49k.json")
    assert [row.doc_id for row in rows] == [None, 1, 2, 2, 3, 5, 6, 7]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == sorted([*encode(t), 2] for _, t in TEXTS)
    ends = np.cumsum([len(row.ids) // 4 for row in rows])
    assert [row.start for row in rows] == [0, *ends[:-1].tolist()]


def test_keys_are_looked_up_across_shards(spark):
    texts = [(n // 3 if 30 <= n < 60 else 7 * n, f"text {n}") for n in range(300)] + [(5_000, f"one of many {n}") for n in range(500)] + [(None, "x")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifest = token_files.write_token_files(_docs(spark, texts), os.path.join(FOLDER, "word_bpe_49k.json"), 2, work_dir(spark, "shards"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert manifest.count() > 1
    stored = {(row.doc_id, row.start, bytes(row.ids)) for row in token_files.read_token_files(manifest).collect()}
    asked = [0, 12, 12, 700, 5_000, 6, None, -4, 10**9]
    keys = spark.createDataFrame([(key, "x") for key in asked], "doc_id long, ids string")
    found = [(row.doc_id, row.start, bytes(row.ids)) for row in token_files.look_up(manifest, keys).collect()]
    assert len(found) == len(set(found)) and set(found) == {row for row in stored if row[0] in asked and row[0] is not None}
    assert {row[0] for row in found} == {0, 12, 700, 5_000}


def test_no_documents(spark):
    empty = _docs(spark, [])
    assert packing.pack_documents(empty, RANKS, end_id=0).count() == 0
    manifest = token_files.write_token_files(empty, os.path.join(FOLDER, "word_bpe_49k.json"), 2, work_dir(spark, "none"))
    assert token_files.read_token_files(manifest).count() == 0
    assert token_files.look_up(manifest, empty).isEmpty()


def test_merge_queue_agrees_with_the_library(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = merge_queue.decode_merged(merge_queue.encode_merged(_docs(spark), path), path).collect()
    assert len(rows) == len(TEXTS)
    for row, (doc_id, text) in zip(rows, TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.doc_id == doc_id and np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert merge_queue.encode_merged(_docs(spark, []), path).isEmpty()


# Pieces whose neighbours decide how they are split, among them made-up special tokens.
FRAGMENTS = ["'s", "'", '"', "S", "s", " ", "\n", "a1", "12", "-", "<|endoftext|>", "É", "e\u0301", "Σ", "İ", "'T", "'re", "!?", "東", "\t", "\u3000", "3.14", "\x00"]


def test_cut_pieces_give_the_ids_of_whole_texts():
    pick = random.Random(1)
    texts = ["".join(pick.choices(FRAGMENTS, k=pick.randint(0, 12))) for _ in range(5_000)]
    merging = merge_queue.MergeEncoder(os.path.join(FOLDER, "byte_bpe_50k.json"), special_as_text=True)
    for encoder, name in ((merging, "byte_bpe_50k.json"), (word_encoder(os.path.join(FOLDER, "word_bpe_49k.json")), "word_bpe_49k.json")):
        encode = _library(name)
        for text, ids in zip(texts, encoder.encode(texts)):
            assert ids.tolist() == encode(text), text


def test_decoding_broken_characters():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), merge_queue.MergeDecoder(path)
    for ids in np.random.default_rng(1).integers(0, 50_257, (500, 5)):
        assert own.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).choice(10**12, 5_000, replace=False) - 10**11
    perfect = token_files.PerfectHash.build(keys)
    assert sorted(perfect.find(keys)) == list(range(len(keys)))
    index = token_files.build_index(np.sort(keys), 0, np.arange(1, len(keys) + 1))
    others = np.arange(2 * 10**12, 2 * 10**12 + 5_000)
    to = perfect.find(others)
    assert not ((to >= 0) & (index["fingerprint"][to] == token_files._fingerprints(others))).any()


__all__ = ["spark"]
