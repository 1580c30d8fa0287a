"""Lookup tables from hashes to numeric rows, stored as sorted arrays and searched via mmap.

Each file is one shard. It contains a header, the distinct rows, the start offset of each 16-bit
key prefix, the low 32 bits of the sorted keys, and each key's row index. Counts are so repetitive
that this lossless dictionary encoding takes about six bytes per key.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from grantloom.llm.arrays import from_binary, lengths_to_offsets, run_offsets, to_binary
from grantloom.llm.messages import hash_to_key, hash_to_shard

_PREFIXES = 1 << 16
# The OS limits memory mappings per process. Files beyond this cap are remapped for each batch.
_MAPPED_FILES = 8192


def serialize_shard(keys: np.ndarray, columns: list[np.ndarray]) -> bytes:
    """Serialize sorted, distinct 48-bit keys and their columns, each with one value per key."""
    # A trailing sentinel row of zeros is returned for missing keys.
    rows = np.zeros((len(keys) + 1, len(columns)), "<f8")
    np.stack(columns, axis=1, out=rows[:-1])
    encoded = to_binary(
        rows.ravel(), np.arange(0, rows.size + 1, len(columns))
    ).dictionary_encode()
    num_distinct = len(encoded.dictionary)
    sections = (
        np.array([len(keys), num_distinct, len(columns)], "<i8"),
        from_binary(encoded.dictionary)[0],
        lengths_to_offsets(np.bincount(keys >> 32, minlength=_PREFIXES)).astype("<u4"),
        np.append(keys, 0).astype("<u4"),
        encoded.indices.to_numpy().astype(_code_type(num_distinct)),
    )
    return b"".join(sections)


class MappedShard:
    """A memory-mapped shard. The OS loads its pages on demand and shares them across processes."""

    def __init__(self, path: str):
        with pa.memory_map(path) as file:
            self._absent, num_distinct, width = np.frombuffer(
                file.read(24), "<i8"
            ).tolist()

            def read_array(dtype, count: int) -> np.ndarray:
                return np.frombuffer(
                    file.read_buffer(count * np.dtype(dtype).itemsize), dtype
                )

            self._rows = read_array("<f8", num_distinct * width).reshape(
                num_distinct, width
            )
            self._begins = read_array("<u4", _PREFIXES + 1)
            self._lows = read_array("<u4", self._absent + 1)
            self._codes = read_array(_code_type(num_distinct), self._absent + 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's row by binary search among the keys with the same prefix."""
        prefixes = keys >> 32
        low_bits = keys.astype(np.uint32)
        idx = self._begins[prefixes].astype(np.int64)
        last_idx = self._begins[1:][prefixes].astype(np.int64) - 1
        prefix_exists = idx <= last_idx
        for power in reversed(range(int((last_idx - idx).max(initial=0)).bit_length())):
            probe = np.minimum(idx + (1 << power), last_idx)
            idx += (probe - idx) * (self._lows[probe] <= low_bits)
        idx[~prefix_exists | (self._lows[idx] != low_bits)] = self._absent
        return self._rows.take(self._codes[idx], axis=0)


class MappedTable:
    """A lookup table over the files ``<path_prefix>-<shard>``, with ``width`` values per row."""

    def __init__(self, path_prefix: str, shards: int, width: int):
        self._stem = path_prefix
        self._shards = shards
        self._width = width
        self._mapped: dict[int, MappedShard] = {}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the row for each 64-bit hash, returning zeros for missing hashes."""
        shard_ids = hash_to_shard(hashes, self._shards)
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[order]
        keys = hash_to_key(hashes[order])
        rows = np.empty((len(keys), self._width))
        for start, end in pairwise(run_offsets(shard_ids)):
            rows[start:end] = self._shard(int(shard_ids[start])).find(keys[start:end])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return rows.take(inverse_order, axis=0)

    def _shard(self, shard_id: int) -> MappedShard:
        shard = self._mapped.get(shard_id) or MappedShard(f"{self._stem}-{shard_id}")
        if len(self._mapped) < _MAPPED_FILES:
            self._mapped[shard_id] = shard
        return shard


def _code_type(num_distinct: int) -> np.dtype:
    return np.min_scalar_type(num_distinct - 1).newbyteorder("<")
