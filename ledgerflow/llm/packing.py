"""Harmonic packing of tokenized documents into sequences of a fixed capacity.

A document is cut into pieces, and a piece of n tokens belongs to the class
k = capacity // n: exactly k such pieces fill one sequence. Every task fills the
sequences of each class by itself, so nothing is shuffled and no task waits for another.
Most cuts are made at powers of two, whose classes leave no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.byte_tokens import encode_text, load_encoding
from ledgerflow.session import ship_code

CAPACITY = 1024
# No document is cut into pieces shorter than this.
LEAST_PIECE = 16

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def piece_lengths(tokens: int, capacity: int = CAPACITY, least: int = LEAST_PIECE) -> list[int]:
    """Lengths, in order, of the pieces that a document of ``tokens`` ids is cut into.

    Whole sequences first, then falling powers of two as long as at least ``least``
    tokens (or none) are left, then the rest.
    """
    full, rest = divmod(tokens, capacity)
    lengths = [capacity] * full
    size = 1 << (capacity - 1).bit_length() - 1
    while rest and size >= least:
        if rest == size or rest - size >= least:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths + [rest] * (rest > 0)


def _sequences(lengths: list[int], capacity: int) -> list[list[int]]:
    """First-fit decreasing: positions in ``lengths`` by sequence."""
    room: list[int] = []
    held: list[list[int]] = []
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        to = next((s for s, free in enumerate(room) if free >= lengths[at]), len(room))
        if to == len(room):
            room.append(capacity)
            held.append([])
        room[to] -= lengths[at]
        held[to].append(at)
    return held


class _Packer:
    """Fills one task's sequences. It holds fewer than k pieces of each class k."""

    def __init__(self, first_id: int, capacity: int, least: int):
        self.next_id, self.capacity, self.least = first_id, capacity, least
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.packed: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        for length in piece_lengths(len(ids), self.capacity, self.least):
            held = self.waiting[self.capacity // length]
            held.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids)))
            start += length
            if len(held) == self.capacity // length:
                self._close(held)
                held.clear()

    def finish(self) -> None:
        """Pack what no class could fill: a bounded number of pieces, whatever the task has read."""
        rest = [piece for held in self.waiting.values() for piece in held]
        for held in _sequences([piece[2] for piece in rest], self.capacity):
            self._close([rest[at] for at in held])
        self.waiting.clear()

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.packed.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.packed)) or [()] * 7
        self.packed = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(
    docs: DataFrame, rank_file: str, end_id: int, capacity: int = CAPACITY, least: int = LEAST_PIECE
) -> DataFrame:
    """Every document's ids, each followed by ``end_id``, packed into sequences.

    Returns one row per piece: doc_id, start (ids of its document before it), length, ids
    (binary: little-endian unsigned 32-bit integers), doc_tokens (ids of its document),
    sequence_id and offset (ids before it in the sequence). Each id is in exactly one
    piece. A sequence shorter than ``capacity`` is to be padded by its reader.

    A null text counts as empty and is packed as its end id alone; null and repeated
    doc_ids are passed on, each row packed by itself. Other columns are ignored. No
    documents give no pieces.
    """
    ship_code(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        # a range of sequence ids for each task
        packer = _Packer(TaskContext.get().partitionId() << 33, capacity, least)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                packer.add(doc_id, np.array([*encode_text(encoding, text.as_py() or ""), end_id], "<u4"))
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)
