"""Encode texts by encoding every distinct piece of text once.

Words repeat, and a tokenizer that splits texts gives a piece the same ids wherever it
stands. Texts are therefore cut where every split ends, the pieces are made distinct by
Arrow's dictionary encoding, and the tokenizer sees only those it has not seen lately.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Bytes of text that are cut and encoded together, and pieces whose ids a process
# remembers: both bound the memory of a task.
BATCH_BYTES = 4_000_000
KNOWN_PIECES = 400_000
KNOWN_CHARS = 64

# Kinds of bytes: white space, ASCII letters, digits, marks and the apostrophe; all others are OTHER.
OTHER, BLANK, LETTER, DIGIT, MARK, APOSTROPHE = range(6)
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = MARK
_KIND[[0x20, 0x0A]] = BLANK
_KIND[0x30:0x3A] = DIGIT
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
_KIND[0x27] = APOSTROPHE


def cuts_between(*pairs: tuple[int, int]) -> np.ndarray:
    """A table that says between which two kinds of bytes a text may be cut."""
    table = np.zeros((6, 6), bool)
    for before, after in pairs:
        table[before, after] = True
    return table


# Splits of byte-level tokenizers: a blank belongs to what follows it, and an apostrophe may begin a contraction.
SPLIT_ENDS = cuts_between(
    *((kind, BLANK) for kind in (LETTER, DIGIT, MARK, APOSTROPHE)),
    *((LETTER, kind) for kind in (DIGIT, MARK, APOSTROPHE)),
    *((DIGIT, kind) for kind in (LETTER, MARK, APOSTROPHE)),
    *((MARK, kind) for kind in (LETTER, DIGIT)),
)
# The same where white space is dropped, so that a word gives the same piece with and without a blank before it.
WORD_ENDS = SPLIT_ENDS | cuts_between(*((BLANK, kind) for kind in (LETTER, DIGIT, MARK, APOSTROPHE)))


class DistinctPieces:
    """Encodes whole texts with ``encode_pieces``, which gives the ids (bytes of 32-bit integers) of each piece."""

    def __init__(
        self, encode_pieces: Callable[[list[str]], list[bytes]], cuts: np.ndarray, words: bool = False, remembered: int = KNOWN_PIECES
    ):
        """``words`` says that the tokenizer folds case and drops white space, so that texts can do so before it."""
        self.encode_pieces = encode_pieces
        self.cuts = cuts.ravel()
        self.words = words
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text, in order. Texts are taken together up to BATCH_BYTES."""
        encoded = [text.encode() for text in texts]
        first, size = 0, 0
        for at, text in enumerate(encoded):
            if size and size + len(text) > BATCH_BYTES:
                yield from self._encode_together(encoded[first:at])
                first, size = at, 0
            size += len(text)
        yield from self._encode_together(encoded[first:])

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of the distinct ``pieces``; remembers those used since the last two clearings."""
        ids = list(map(self.known.get, pieces))
        late = [at for at, found in enumerate(ids) if found is None]
        new = []
        for at in late:
            ids[at] = self.older.get(pieces[at])
            if ids[at] is None:
                new.append(at)
        for at, encoded in zip(new, self.encode_pieces([pieces[at] for at in new])):
            ids[at] = encoded
        self.known.update((pieces[at], ids[at]) for at in late if len(pieces[at]) <= KNOWN_CHARS)
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        return ids

    def _places(self, kind: np.ndarray) -> np.ndarray:
        places = np.zeros(len(kind) + 1, bool)
        np.take(self.cuts, kind[:-1] * np.uint8(6) + kind[1:], out=places[1:-1])
        return places

    def _encode_together(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        if not len(texts) or not ends[-1]:
            yield from (np.zeros(0, np.uint32) for _ in texts)
            return
        whole = b"".join(texts)
        # bytes.lower changes ASCII letters only
        data = np.frombuffer(whole.lower() if self.words else whole, np.uint8)
        kind = _KIND[data]
        cut = self._places(kind)
        cut[0] = True
        cut[ends] = True
        starts = np.flatnonzero(cut[:-1])
        offsets = np.append(starts, len(data))
        if self.words:
            # white space that is a piece by itself
            lone = (np.diff(offsets) == 1) & (kind[starts] == BLANK)
            visible = np.ones(len(data), bool)
            visible[starts[lone]] = False
            data = data[visible]
            offsets = offsets - np.append(np.cumsum(lone) - lone, lone.sum())
            starts, offsets = starts[~lone], np.append(offsets[:-1][~lone], len(data))
            if not len(starts):
                yield from (np.zeros(0, np.uint32) for _ in texts)
                return
        # pieces tile the buffer, so their starts are the offsets of an Arrow string array
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
        distinct = pieces.dictionary_encode()
        ids = self._ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        flat = np.frombuffer(b"".join(ids), np.uint32)
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(counts) - counts
        which = distinct.indices.to_numpy()
        n = counts[which]
        done = np.cumsum(n)
        out = flat[np.arange(done[-1]) + np.repeat(first[which] - (done - n), n)]
        text_ends = np.concatenate([[0], done])[np.searchsorted(starts, ends)]
        yield from np.split(out, text_ends[:-1])


class WordEncoder(DistinctPieces):
    """Whole texts' ids by a tokenizer file that folds case and drops white space, without special tokens."""

    def __init__(self, path: str):
        # Spark already runs a task on every core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # their strings in a text are ordinary text
        self.tokenizer.encode_special_tokens = True
        super().__init__(self._library_ids, WORD_ENDS, words=True)

    def _library_ids(self, pieces: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encoded]


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of the tokenizer file ``path``, loaded once per process."""
    return WordEncoder(path)
