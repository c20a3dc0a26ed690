"""Token ids in raw binary files, with a minimal perfect hash index for access by key.

Documents are sorted by id and written as shards. A shard is two files: ``.ids`` holds the
ids of its documents one after another as little-endian unsigned 16-bit integers (32-bit
for vocabularies beyond 65,536), and ``.index`` (NumPy's npz) says where each document's
ids lie. The index needs about three bits a key to map a key to its entry; the entry
holds a fingerprint, which tells keys that are in the shard from others.

A task names its files uniquely and reports them in its result. Files of attempts that
failed are thus never read.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.distinct_pieces import word_encoder
from ledgerflow.session import ship_code

READ_BYTES = 8_000_000
SHARDS = "shard long, path string, tokens long, first_key long, last_key long"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of integer keys."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, -2) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Maps n distinct integer keys to 0 … n-1 without storing them.

    On each level the keys that hash to a bit of their own are settled there, and the others
    go on to the next level. A key's number is the count of settled bits before its own.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes = [np.zeros(0, np.uint64)], []
        while len(keys):
            words = (2 * len(keys) + 63) // 64
            place = (_mixed(keys, len(sizes)) % np.uint64(words * 64)).astype(np.int64)
            alone = np.bincount(place, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(words)
            keys = keys[~alone[place]]
        return cls(np.concatenate(levels), np.array(sizes, np.int64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or some key's number, for keys it was not built from."""
        found = np.full(len(keys), -1, np.int64)
        open_, first = np.arange(len(keys)), 0
        for level, words in enumerate(self.sizes):
            place = _mixed(keys[open_], level) % np.uint64(words * 64)
            word, bit = first + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            here = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[here]] = (self.before[word] + np.bitwise_count(below))[here]
            open_, first = open_[~here], first + words
        return found


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def build_index(keys: np.ndarray, unkeyed: int, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Index arrays of a shard whose first ``unkeyed`` documents have no key; ``keys`` are sorted."""
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    perfect = PerfectHash.build(distinct)
    to = perfect.find(distinct)
    index = {"words": perfect.words, "sizes": perfect.sizes, "keys": keys, "unkeyed": np.array(unkeyed), "ends": ends}
    for name, values in (("fingerprint", _fingerprints(distinct)), ("first", first + unkeyed), ("copies", copies)):
        index[name] = np.zeros(len(distinct), values.dtype)
        index[name][to] = values
    return index


class TokenShard:
    """Reads one shard: ``find`` looks keys up in constant time, ``ids`` reads documents by position."""

    def __init__(self, path: str):
        self.storage, self.path = _storage(path)
        with self.storage.open_input_stream(f"{self.path}.index") as file, np.load(io.BytesIO(file.read())) as arrays:
            self.index = dict(arrays)
        self.perfect = PerfectHash(self.index["words"], self.index["sizes"])
        self.starts = np.concatenate([[0], self.index["ends"]])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, the position of its first document here and how many follow under it (0: none)."""
        to = self.perfect.find(keys)
        if not len(self.index["fingerprint"]):
            return to, np.zeros(len(keys), np.int64)
        known = (to >= 0) & (self.index["fingerprint"][to] == _fingerprints(keys))
        return np.where(known, self.index["first"][to], -1), np.where(known, self.index["copies"][to], 0)

    def ids(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of the documents at ``positions``. Neighbours are read together, in bounded blocks."""
        width = int(self.index["width"])
        with self.storage.open_input_file(f"{self.path}.ids") as file:
            at = 0
            while at < len(positions):
                to = at + 1
                first = self.starts[positions[at]]
                while (
                    to < len(positions)
                    and positions[to] == positions[to - 1] + 1
                    and (self.starts[positions[to] + 1] - first) * width <= READ_BYTES
                ):
                    to += 1
                last = self.starts[positions[to - 1] + 1]
                block = np.frombuffer(file.read_at(int(last - first) * width, int(first) * width), f"<u{width}")
                for position in positions[at:to]:
                    yield block[self.starts[position] - first : self.starts[position + 1] - first]
                at = to


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Write the ids of all documents, each followed by ``end_id``, in ascending doc_id order.

    ``folder`` must be new, and every executor must reach it. Returns the manifest, which is
    also stored there (see :func:`read_manifest`).

    A null text counts as empty. Documents without an id come first and are stored without a
    key. Equal ids are ordered by a hash of their texts, which also lets a very frequent id
    spread over several shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_code(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{number:06d}-{uuid.uuid4().hex[:8]}"
        encoder = word_encoder(tokenizer_file)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        storage, place = _storage(path)
        keys, unkeyed, lengths = [], 0, []
        with storage.open_output_stream(f"{place}.ids") as file:
            for batch in batches:
                unkeyed += batch["doc_id"].null_count
                keys.append(batch["doc_id"].drop_null().to_numpy())
                for ids in encoder.encode([text or "" for text in batch["text"].to_pylist()]):
                    file.write(np.append(ids, np.uint32(end_id)).astype(f"<u{width}").tobytes())
                    lengths.append(len(ids) + 1)
        if lengths:
            index = build_index(np.concatenate(keys), unkeyed, np.cumsum(lengths, dtype=np.int64))
            with storage.open_output_stream(f"{place}.index") as file:
                np.savez(packed := io.BytesIO(), width=np.array(width), **index)
                file.write(packed.getvalue())
            held = np.concatenate(keys)
            ends = {"first_key": held[:1], "last_key": held[-1:]} if len(held) else {"first_key": [None], "last_key": [None]}
            row = {"shard": [number], "path": [path], "tokens": [sum(lengths)]}
            yield pa.record_batch(row | {name: pa.array(key, pa.int64()) for name, key in ends.items()})

    storage, place = _storage(folder)
    storage.create_dir(place)
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    ordered.select("doc_id", "text").mapInArrow(write, SHARDS).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard of ``folder``: shard, path, start (ids in the shards before it), first_key and last_key.

    The keys are null if no document of the shard has one.
    """
    shards = spark.read.schema(SHARDS).parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("shard", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "first_key", "last_key")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it) and ids.

    Each key is looked up in its shard's index, and the ids are read at the place that it
    names. ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    ship_code(manifest.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                yield from _read_shard(TokenShard(path), start)

    shards = max(1, manifest.count())
    return manifest.select("path", "start").repartition(shards).mapInArrow(read, "doc_id long, start long, ids binary")


def _read_shard(shard: TokenShard, start: int) -> Iterator[pa.RecordBatch]:
    unkeyed = int(shard.index["unkeyed"])
    yield from _read_documents(shard, [None] * unkeyed, np.arange(unkeyed), start)
    yield from _read_keys(shard, np.unique(shard.index["keys"]), start)


def _read_keys(shard: TokenShard, keys: np.ndarray, start: int) -> Iterator[pa.RecordBatch]:
    """All documents of the shard under ``keys``."""
    first, copies = shard.find(keys)
    positions = np.repeat(first - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    yield from _read_documents(shard, np.repeat(keys, copies).tolist(), positions, start)


def _read_documents(shard: TokenShard, doc_ids: list, positions: np.ndarray, start: int, rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(positions), rows):
        some = positions[at : at + rows]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[at : at + rows], pa.int64()),
                "start": pa.array(start + shard.starts[some], pa.int64()),
                "ids": pa.array([ids.astype("<u4").tobytes() for ids in shard.ids(some)], pa.binary()),
            }
        )


def look_up(manifest: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents that ``keys`` (column doc_id) name: doc_id, start and ids, as :func:`read_token_files` gives them.

    The key ranges of the shards, one row each, are held on the driver and tell which shards can hold a
    key, so only their indexes are opened. Unknown keys give no row, and neither do nulls; repeated ones count once.
    """
    ship_code(manifest.sparkSession)
    shards = manifest.where("first_key is not null").orderBy("shard").toArrow()
    first, last = shards["first_key"].to_numpy(), shards["last_key"].to_numpy()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["doc_id"].to_numpy()
            # a frequent key may fill several shards
            low, high = np.searchsorted(last, held, "left"), np.searchsorted(first, held, "right")
            times = np.maximum(high - low, 0)
            at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            yield pa.record_batch({"at": at, "doc_id": np.repeat(held, times)})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, opened = None, -1
        for batch in batches:
            at, held = batch["at"].to_numpy(), batch["doc_id"].to_numpy()
            for number in np.unique(at):
                if number != opened:
                    shard, opened = TokenShard(shards["path"][int(number)].as_py()), number
                yield from _read_keys(shard, held[at == number], shards["start"][int(number)].as_py())

    wanted = keys.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().distinct()
    placed = wanted.mapInArrow(place, "at long, doc_id long").repartition("at").sortWithinPartitions("at", "doc_id")
    return placed.mapInArrow(read, "doc_id long, start long, ids binary")
