"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Texts are encoded in the partitions that hold them, without a shuffle. A long text is
cut into pieces where no token can cross, so the memory of the regular-expression
splitter stays bounded and the ids equal those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import ship_code

# How the rank files' tokenizers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_CHARS = 50_000

# Unicode white space, as the split pattern's \s sees it.
_SPACE_CODES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_LONG_SPACE = re.compile(f"[{''.join(map(chr, _SPACE_CODES))}]{{{PIECE_CHARS},}}")

# No alternative of the pattern goes on from a visible character into white space.
_SAFE_CUT = re.compile(r"\S(?=[ \n])")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of ``rank_file``, without special tokens; loaded once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encode_cut(encoding: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = _SAFE_CUT.search(text, start + PIECE_CHARS - 1)
        if cut is None:
            break
        yield encoding.encode_ordinary(text[start : cut.end()])
        start = cut.end()
    yield encoding.encode_ordinary(text[start:])


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of the whole ``text``, as ``encoding.encode_ordinary(text)`` defines them, at any length.

    A run of white space longer than a piece is one split (all of it but its last
    character if something follows). It is merged directly, because the splitter's
    backtracking would overflow on it.
    """
    if len(text) <= PIECE_CHARS:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        for part in _encode_cut(encoding, text[start : run.start()]):
            ids += part
        ids += encoding._encode_single_piece(text[run.start() : end])
        start = end
    for part in _encode_cut(encoding, text[start:]):
        ids += part
    return ids


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every whole text.

    Returns doc_id and ids (binary: little-endian unsigned 32-bit integers), one row per
    row of ``docs``. A null text counts as empty and gives no ids; a null or repeated
    doc_id is passed on. Other columns of ``docs`` are ignored.
    """
    ship_code(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            ids = [np.array(encode_text(encoding, text.as_py() or ""), "<u4").tobytes() for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The rows of :func:`encode_documents` with their raw bytes in a column ``decoded``.

    The bytes of a token need not be whole characters, so nothing is read as text here.
    Null ids give empty bytes.
    """
    ship_code(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            decoded = [encoding.decode_bytes(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in batch["ids"]]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
