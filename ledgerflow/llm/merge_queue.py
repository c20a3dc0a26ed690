"""Byte-level BPE encoding and decoding from a tokenizer's vocabulary and merge list.

A text is split as the tokenizer file says, and each distinct split is encoded once: its
symbols form a doubly linked list, and a priority queue holds the merges that neighbours
allow, lowest rank first. An entry is stale, and skipped, when one of its symbols was
merged into another in the meantime. Decoding puts the vocabulary's strings together.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.byte_tokens import SPLIT_PATTERN
from ledgerflow.llm.distinct_pieces import SPLIT_ENDS, DistinctPieces
from ledgerflow.session import ship_code


# Distinct splits that a process remembers; with their ids they take about 500 bytes each.
KNOWN_SPLITS = 100_000
# Documents that are encoded together, which bounds the copies of their texts that a process holds.
ROWS = 250


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer.

    Visible Latin-1 characters stand for themselves, the other bytes, in order, for U+0100 onwards.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + at): byte for at, byte in enumerate(hidden)}


def _stored(path: str) -> tuple[dict, dict[str, int]]:
    """The model of a tokenizer file, and the ids of its special tokens."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    return stored["model"], {token["content"]: token["id"] for token in stored["added_tokens"]}


def merge_symbols(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring ``symbols`` until no merge applies: the lowest rank first, then the leftmost.

    ``merges`` gives the rank and the new symbol of a pair.
    """
    end = len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    queue = []
    for at in range(end - 1):
        if found := merges.get((symbols[at], symbols[at + 1])):
            queue.append((found[0], at, found[1], symbols[at], symbols[at + 1]))
    heapify(queue)
    while queue:
        _, at, merged, left, right = heappop(queue)
        other = after[at]
        if symbols[at] != left or other == end or symbols[other] != right:
            continue
        symbols[at], symbols[other] = merged, -1
        after[at] = following = after[other]
        if following < end:
            before[following] = at
            if found := merges.get((merged, symbols[following])):
                heappush(queue, (found[0], at, found[1], merged, symbols[following]))
        if (previous := before[at]) >= 0 and (found := merges.get((symbols[previous], merged))):
            heappush(queue, (found[0], previous, found[1], symbols[previous], merged))
    return [symbol for symbol in symbols if symbol >= 0]


class MergeEncoder:
    """Encodes whole texts by a byte-level BPE tokenizer file (JSON).

    The file's special tokens are found in a text, as the tokenizers library does by
    default, unless ``special_as_text`` says that their strings are ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        model, special = _stored(path)
        vocabulary = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right]) for rank, (left, right) in enumerate(pairs)
        }
        self.of_byte = [0] * 256
        for letter, byte in byte_letters().items():
            self.of_byte[byte] = vocabulary[letter]
        self.special = {} if special_as_text else special
        self.find_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN)
        self.pieces = DistinctPieces(self._piece_ids, SPLIT_ENDS, remembered=KNOWN_SPLITS)

    def _piece_ids(self, pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            ids = array("I")
            for part in self.split.findall(piece):
                ids.extend(merge_symbols([self.of_byte[byte] for byte in part.encode()], self.merges))
            yield ids.tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text, in order."""
        parts, special = [], []
        for text in texts:
            found = [*self.find_special.finditer(text)] if self.special else []
            special.append([self.special[match[0]] for match in found])
            edges = [0, *(edge for match in found for edge in match.span()), len(text)]
            parts += [text[start:end] for start, end in zip(edges[::2], edges[1::2])] if found else [text]
        encoded = self.pieces.encode(parts)
        for between in special:
            ids = next(encoded)
            if between:
                ids = np.concatenate([ids, *(part for token in between for part in (np.array([token], np.uint32), next(encoded)))])
            yield ids


class MergeDecoder:
    """Decodes ids by the vocabulary of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        model, special = _stored(path)
        letters = byte_letters()
        self.strings = {number: bytes(letters[letter] for letter in token) for token, number in model["vocab"].items()}
        self.strings |= {number: token.encode() for token, number in special.items()}

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included. Bytes that form no character become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def merge_encoder(path: str, special_as_text: bool = False) -> MergeEncoder:
    """The encoder of the tokenizer file ``path``, loaded once per process."""
    return MergeEncoder(path, special_as_text)


@lru_cache(maxsize=4)
def merge_decoder(path: str) -> MergeDecoder:
    """The decoder of the tokenizer file ``path``, loaded once per process."""
    return MergeDecoder(path)


def encode_merged(docs: DataFrame, tokenizer_file: str, special_as_text: bool = False) -> DataFrame:
    """Token ids of every whole text: doc_id and ids (binary: little-endian unsigned 32-bit integers).

    One row per row of ``docs``. A null text counts as empty and gives no ids; a null or
    repeated doc_id is passed on. Other columns are ignored.
    """
    ship_code(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_encoder(tokenizer_file, special_as_text)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                rows = batch.slice(first, ROWS)
                ids = [found.astype("<u4").tobytes() for found in encoder.encode([text or "" for text in rows["text"].to_pylist()])]
                yield pa.record_batch({"doc_id": rows["doc_id"], "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_merged(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows of :func:`encode_merged` with their texts in a column ``decoded``. Null ids give an empty text."""
    ship_code(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = merge_decoder(tokenizer_file)
        for batch in batches:
            decoded = [decoder.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch["ids"].to_pylist()]
            yield batch.append_column("decoded", pa.array(decoded, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded string")
