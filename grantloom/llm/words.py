"""Vectorized word splitting and hashing over batches of UTF-8 text.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Operators compare words and word sequences by 64-bit hashes.
"""

from collections.abc import Callable

import numpy as np
import xxhash

from grantloom.llm.arrays import (
    ArrowColumn,
    Ragged,
    from_binary,
    hash_pairs,
    ragged_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Spans longer than this many bytes are rare and faster to hash individually.
_LONG_SPAN = 64


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5


def find_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word start and end positions in ``data``, and each text's offset into those arrays."""
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = hash_pairs(
        lengths.view(np.uint64), uint64_view[starts] & _LOW_BYTES[lengths.clip(max=8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset] & _LOW_BYTES[remaining.clip(max=8)]
        )
        hashes[pending] = hash_pairs(hashes[pending], chunk)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_words(texts: ArrowColumn, lower: bool) -> Ragged:
    """Return the word hashes of each text. Null texts are treated as empty."""
    data, offsets = from_binary(texts)
    starts, ends, word_offsets = find_words(data, offsets)
    return hash_spans(lower_ascii(data) if lower else data, starts, ends), word_offsets


class WordCache:
    """Cache of token ids by word, so that a task encodes each distinct word once.

    ``encode`` maps word bytes to token ids, both as ragged arrays. The cache is a hash table with
    linear probing. It is cleared when half full, which limits it to about 80 MB.
    """

    SLOTS = 1 << 22
    MAX_IDS = 1 << 23

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray], Ragged]):
        self._encode = encode
        self._clear()

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """Return the token ids for each span of ``data``. Spans must be non-empty."""
        if 2 * len(self._hashes) >= self.SLOTS or len(self._ids) > self.MAX_IDS:
            self._clear()
        hashes = hash_spans(data, starts, ends).view(np.int64)
        entries = self._find(hashes)

        misses = np.flatnonzero(entries == 0)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = len(self._hashes) + inverse
        first_idx = misses[first_idx]
        indices, word_offsets = ragged_ranges(
            starts[first_idx], ends[first_idx] - starts[first_idx]
        )
        self._add(new_hashes, *self._encode(data[indices], word_offsets))

        id_starts = self._offsets[entries]
        indices, offsets = ragged_ranges(
            id_starts, self._offsets[1:][entries] - id_starts
        )
        return self._ids[indices], offsets

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        entries = self._entry_of[hashes & (self.SLOTS - 1)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[entries] != hashes)
        step = 0
        while len(pending := pending[entries[pending] != 0]):
            step += 1
            entries[pending] = self._entry_of[
                (hashes[pending] + step) & (self.SLOTS - 1)
            ]
            pending = pending[self._hashes[entries[pending]] != hashes[pending]]
        return entries

    def _add(self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        num_existing = len(self._hashes)
        self._hashes = np.concatenate([self._hashes, hashes])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        pending = np.arange(num_existing, min(len(self._hashes), self.SLOTS // 2))
        step = 0
        while len(pending):
            slots = (self._hashes[pending] + step) & (self.SLOTS - 1)
            is_free = self._entry_of[slots] == 0
            self._entry_of[slots[is_free]] = pending[is_free]
            pending = pending[self._entry_of[slots] != pending]
            step = step + 1

    def _clear(self) -> None:
        # Entry 0 is a sentinel that marks free slots.
        self._entry_of = np.zeros(self.SLOTS, np.int32)
        self._hashes = np.zeros(1, np.int64)
        self._offsets = np.zeros(2, np.int64)
        self._ids = np.empty(0, np.int32)
