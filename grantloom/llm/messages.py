"""Shuffle n-gram counts as packed arrays instead of one Spark row per n-gram.

The hash space is range-partitioned into shards. Each task pre-aggregates its records, so a
frequent n-gram produces one record like any other, and then emits a single row per shard. Within
a shard, records are keyed by the low 48 bits of their hash. Shards grow in number rather than
size, so the collision probability per record stays near one in 200 million.
"""

import numpy as np
import pyarrow as pa

from grantloom.llm.arrays import from_binary, run_offsets, to_binary

MESSAGE_SCHEMA = "shard int, high binary, low binary, records binary"
KEY_BITS = 48


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to a shard id, preserving sort order."""
    return ((hashes >> 32) * num_shards >> 32).astype(np.min_scalar_type(num_shards))


def hash_to_key(hashes: np.ndarray) -> np.ndarray:
    """Return the low ``KEY_BITS`` bits of each hash, which form its key within a shard."""
    return (hashes & ((1 << KEY_BITS) - 1)).view(np.int64)


def encode_messages(
    hashes: np.ndarray, records: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Encode sorted hashes and their records as one message per shard."""
    shard_ids = hash_to_shard(hashes, num_shards)
    offsets = run_offsets(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]].astype(np.int32),
            "high": to_binary((hashes >> 32).astype("<u2"), offsets),
            "low": to_binary(hashes.astype("<u4"), offsets),
            "records": to_binary(records, offsets),
        }
    )


def decode_messages(
    messages: pa.Table, dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a shard's messages into keys, records and per-message offsets."""
    high_bits, offsets = from_binary(messages["high"], "<u2")
    keys = high_bits.astype(np.int64) << 32 | from_binary(messages["low"], "<u4")[0]
    return keys, from_binary(messages["records"], dtype)[0], offsets
