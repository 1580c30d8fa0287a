"""The Python steps that run inside tasks, each on one piece of a graph of bounded size."""

import sys
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These functions travel with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The arrays of a block, as grantloom.graph.blocks lays them out. Each is stored compressed.
# Per node: its number, its degree (patents or size), its seats on wires that belong to teams, and
# its strength, the co-members summed over its teams.
# Per wire end: the index of its node and of its wire.
# Per wire: its ends in this block if it belongs to a member, else 0.
# Per peer block: its number, and where its wires start in the block's sorted wires.
_BLOCK_ARRAY_DTYPES = {
    "nodes": np.int64,
    "degree": np.int64,
    "crowd_seats": np.int32,
    "strength": np.float64,
    "node_of": np.int32,
    "wire_of": np.int32,
    "member_ends": np.int32,
    "peers": np.int32,
    "peer_starts": np.int32,
}
BLOCK_SCHEMA = "block int, " + ", ".join(
    f"{name} binary" for name in _BLOCK_ARRAY_DTYPES
)
MESSAGE_SCHEMA = "block int, sender int, payload binary"
# The sender of the message in which a member block remembers something of its last step.
_STATE_SENDER = -1
# It has this sender instead if a label of the block has moved in that step.
MOVED = -2


def pack_block(key: tuple, ends: pa.Table) -> pa.Table:
    """One row of arrays from a block's wire ends. Both blocks of a wire sort it alike."""
    ends = ends.sort_by(
        [(name, "ascending") for name in ("peer", "per_member", "wire")]
    )
    column = {name: ends[name].to_numpy() for name in ends.column_names}
    changes = (
        column[name][1:] != column[name][:-1] for name in ("peer", "per_member", "wire")
    )
    starts_wire = np.r_[True, np.logical_or.reduce(list(changes))]
    wire_of = np.cumsum(starts_wire) - 1
    nodes, node_of = np.unique(column["node"], return_inverse=True)
    peers, peer_starts = np.unique(column["peer"][starts_wire], return_index=True)
    arrays = {
        "nodes": nodes,
        "degree": np.bincount(node_of, column["degree"]) // np.bincount(node_of),
        "crowd_seats": np.bincount(node_of, ~column["per_member"]),
        "strength": np.bincount(node_of, column["strength"]),
        "node_of": node_of,
        "wire_of": wire_of,
        "member_ends": np.bincount(wire_of, column["per_member"]),
        "peers": peers,
        "peer_starts": np.r_[peer_starts, starts_wire.sum()],
    }
    packed = {
        name: [_compress(arrays[name].astype(kind))]
        for name, kind in _BLOCK_ARRAY_DTYPES.items()
    }
    return pa.table({"block": [key[0]], **packed})


def member_scores(layout: pa.Table, inbox: pa.Table, damping: float) -> pa.Table:
    """A block's ``member`` and ``score`` after the pools in the inbox; 1 before any arrive."""
    block = _unpack_block(layout)
    return pa.table(
        {"member": block["nodes"], "score": _compute_scores(block, inbox, damping)}
    )


def send_shares(layout: pa.Table, inbox: pa.Table, damping: float) -> pa.Table:
    """Messages with what each member gives to one neighbour for one shared patent.

    A team's wire brings back its whole pool, so the memo holds what members gave over such wires.
    """
    block = _unpack_block(layout)
    shares = _compute_scores(block, inbox, damping) / block["strength"]
    given = (shares * block["crowd_seats"])[block["crowd_seats"] > 0]
    memo = _build_messages(layout["block"], _STATE_SENDER, [given.tobytes()])
    return pa.concat_tables([memo, _scatter(layout, block, shares)])


def send_pools(layout: pa.Table, inbox: pa.Table) -> pa.Table:
    """Messages with the shares that teams have collected, on a member's wire less their own."""
    memo, shares = _split_state_messages(inbox)
    if not layout.num_rows:
        return memo
    block = _unpack_block(layout)
    own = block["member_ends"] * _decode_doubles(shares)
    return pa.concat_tables(
        [memo, _scatter(layout, block, _gather(block, shares), own)]
    )


def member_labels(layout: pa.Table, inbox: pa.Table) -> pa.Table:
    """A block's ``member`` and ``label`` after the ballots in the inbox."""
    block = _unpack_block(layout)
    return pa.table(
        {
            "member": block["nodes"],
            "label": _select_top_labels(block, _split_state_messages(inbox)[1])[0],
        }
    )


def send_member_votes(
    layout: pa.Table, inbox: pa.Table, full_vote: int, half_say: int
) -> pa.Table:
    """Each member's ballot for the label with most backing, or at first for their own number."""
    block = _unpack_block(layout)
    before, ballots = _split_state_messages(inbox)
    labels = (
        _select_top_labels(block, ballots)[0] if ballots.num_rows else block["nodes"]
    )
    votes = _damp_votes(full_vote * np.sqrt(block["degree"]), block["degree"], half_say)
    digest = [sha256(labels).digest()]
    sender = _STATE_SENDER if before["payload"].to_pylist() == digest else MOVED
    memo = _build_messages(layout["block"], sender, digest)
    return pa.concat_tables([memo, _build_vote_messages(layout, block, labels, votes)])


def send_team_votes(layout: pa.Table, inbox: pa.Table, half_say: int) -> pa.Table:
    """Each team's ballot for the label with most votes among its members. Memos pass through."""
    memo, ballots = _split_state_messages(inbox)
    if not layout.num_rows:
        return memo
    block = _unpack_block(layout)
    labels, backing = _select_top_labels(block, ballots)
    votes = _damp_votes(backing, block["degree"], half_say)
    return pa.concat_tables([memo, _build_vote_messages(layout, block, labels, votes)])


def _compute_scores(block: dict, inbox: pa.Table, damping: float) -> np.ndarray:
    if not inbox.num_rows:
        return np.ones(len(block["nodes"]))
    memo, pools = _split_state_messages(inbox)
    received = _gather(block, pools)
    received[block["crowd_seats"] > 0] -= _decode_doubles(memo)
    return round(1 - damping, 12) + damping * received


def _damp_votes(votes: np.ndarray, degree: np.ndarray, half_say: int) -> np.ndarray:
    return np.ceil(votes / (1 + np.square(degree / half_say))).astype(np.int64)


def _build_vote_messages(
    layout: pa.Table, block: dict, labels: np.ndarray, votes: np.ndarray
) -> pa.Table:
    """One message per peer, with the votes for each label on each wire to it."""
    names, label_of = np.unique(labels, return_inverse=True)
    ends = block["node_of"]
    wires, label_of, votes = _sum_votes_by_pair(
        block["wire_of"], label_of[ends], votes[ends]
    )
    ballots = np.stack([np.diff(wires, prepend=-1), names[label_of], votes])
    bounds = pairwise(np.searchsorted(wires, block["peer_starts"]))
    payloads = [_compress(ballots[:, start:end].ravel()) for start, end in bounds]
    return _build_messages(block["peers"], layout["block"][0].as_py(), payloads)


def _select_top_labels(
    block: dict, messages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Per node, the label with most votes, and those votes. The higher hash wins a tie."""
    parts = [
        _decompress(part.as_buffer(), np.int64).reshape(3, -1)
        for part in messages["payload"]
    ]
    starts_wire, labels, votes = np.hstack(parts)
    hashes, rank = np.unique(_xxhash64(labels), return_inverse=True)
    names = np.empty_like(hashes)
    names[rank] = labels

    # A wire has either one ballot or one end here, so there is at most one pairing per seat.
    starts = np.flatnonzero(starts_wire)
    counts = np.diff(starts, append=len(labels))[block["wire_of"]]
    offsets = starts[block["wire_of"]] - np.cumsum(counts) + counts
    ballot_of = np.repeat(offsets, counts) + np.arange(counts.sum())
    voters = np.repeat(block["node_of"], counts)
    voters, rank, votes = _sum_votes_by_pair(voters, rank[ballot_of], votes[ballot_of])

    firsts = _run_starts(voters)
    most = np.maximum.reduceat(votes, firsts)
    return (
        names[np.maximum.reduceat(np.where(votes == most[voters], rank, -1), firsts)],
        most,
    )


def _sum_votes_by_pair(
    places: np.ndarray, choices: np.ndarray, votes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The distinct pairs of two indexes in ascending order, and the sum of their votes."""
    pairs = places.astype(np.int64) << 32 | choices
    order = np.argsort(pairs)
    starts = _run_starts(pairs[order])
    distinct = pairs[order[starts]]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.add.reduceat(votes[order], starts)


def _run_starts(indexes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(indexes, prepend=-1))


def _xxhash64(numbers: np.ndarray) -> np.ndarray:
    """XXH64 with seed 42, as the SQL function of that name. No two longs have the same hash."""
    p1 = 0x9E3779B185EBCA87
    p2 = 0xC2B2AE3D27D4EB4F
    p3 = 0x165667B19E3779F9
    p4, p5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
    bits = numbers.view(np.uint64) * p2
    bits = (bits << 31 | bits >> 33) * p1 ^ (42 + p5 + 8)
    bits = (bits << 27 | bits >> 37) * p1 + p4
    bits = (bits ^ bits >> 33) * p2
    bits = (bits ^ bits >> 29) * p3
    return (bits ^ bits >> 32).view(np.int64)


def _compress(values: np.ndarray) -> bytes:
    """The size and the compressed bytes, grouped by their place in a value so that zeros meet."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _decompress(data: pa.Buffer, kind: type) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return (
        np.column_stack(planes.reshape(np.dtype(kind).itemsize, -1)).ravel().view(kind)
    )


def _unpack_block(layout: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: _decompress(layout[name][0].as_buffer(), kind)
        for name, kind in _BLOCK_ARRAY_DTYPES.items()
    }


def _split_state_messages(inbox: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_memo = inbox["sender"].to_numpy() < 0
    return inbox.filter(is_memo), inbox.filter(~is_memo).sort_by("sender")


def _decode_doubles(messages: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(messages["payload"].to_pylist()))


def _gather(block: dict, messages: pa.Table) -> np.ndarray:
    """Per node, the sum of what arrived on its wires."""
    return np.bincount(block["node_of"], _decode_doubles(messages)[block["wire_of"]])


def _scatter(
    layout: pa.Table, block: dict, values: np.ndarray, less: np.ndarray | float = 0.0
) -> pa.Table:
    """One message per peer, with the sum of the node values on each wire to it minus ``less``."""
    wires = np.bincount(block["wire_of"], values[block["node_of"]]) - less
    buffers = [
        None,
        pa.py_buffer(block["peer_starts"] * wires.itemsize),
        pa.py_buffer(wires),
    ]
    payloads = pa.Array.from_buffers(pa.binary(), len(block["peers"]), buffers)
    return _build_messages(block["peers"], layout["block"][0].as_py(), payloads)


def _build_messages(blocks, sender: int, payloads) -> pa.Table:
    senders = np.full(len(blocks), sender, np.int32)
    return pa.table({"block": blocks, "sender": senders, "payload": payloads})
