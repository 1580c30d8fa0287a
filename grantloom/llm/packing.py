"""Pack documents into training windows using Karmarkar-Karp multiway differencing.

A document longer than a window is split into full windows and a remainder. The pieces are
hash-partitioned into groups of bounded size, and each group is packed independently (Karmarkar and
Karp, "The differencing method of set partitioning", 1982), adding windows until none overflows.
"""

import heapq
from bisect import insort
from collections.abc import Iterator
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from grantloom.llm import corpus
from grantloom.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    ragged_ranges,
    row_numbers,
    to_binary,
)
from grantloom.llm.batches import text_batches
from grantloom.llm.tokens import (
    ENCODE_BYTES,
    TASK_BYTES,
    DocumentEncoder,
    broadcast_vocabulary,
)

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int = 2048,
    extra_window_ratio: float = 0.005,
    pieces_per_group: int = 2048,
) -> DataFrame:
    """Tokenize each ``text`` with a vocabulary file and pack its pieces into windows.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian uint32), ``sequence_id`` (the window id; unique but not
    consecutive) and ``offset`` (position in the window, contiguous from 0). No window exceeds
    ``capacity`` tokens, and a task packs at most about ``pieces_per_group`` pieces at a time.

    To avoid splitting pieces, a group may exceed its minimum window count by the fraction
    ``extra_window_ratio``. Any remaining overflow is split off and packed into additional windows.
    With a ratio of 1, no piece is split in practice, at the cost of a few percent of padding.

    Every document ends with ``end_id``, so a null or empty text becomes a single-token piece. A
    long text fills whole windows, and only its remainder shares one. Length ties are broken by
    ``doc_id`` and ``start``, so the result does not depend on partitioning. Rows with a null id
    are dropped, duplicate ids keep the greatest text, other columns are ignored, and empty input
    returns no rows.
    """
    spark = docs.sparkSession
    docs = corpus.deduplicate_documents(corpus.select_id_and_text(docs))
    num_docs, total_bytes = corpus.measure_corpus_size(docs)
    num_groups = max(1, ceil((num_docs + total_bytes / capacity) / pieces_per_group))
    vocab_broadcast = broadcast_vocabulary(spark, vocabulary_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(vocab_broadcast.value, end_id)
        for batch in text_batches(batches, ENCODE_BYTES):
            yield _split_documents(
                batch["doc_id"], *encoder.encode(batch["text"]), capacity
            )

    def pack_group(key: tuple, pieces: pa.Table) -> pa.Table:
        return _assign_windows(
            pieces.drop_columns("group"),
            key[0].as_py() << 32,
            capacity,
            extra_window_ratio,
        )

    return (
        docs.coalesce(corpus.compute_num_partitions(spark, total_bytes, TASK_BYTES))
        .mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("group", corpus.hash_partition_id(num_groups, "doc_id", "start"))
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_windows(pieces: DataFrame) -> DataFrame:
    """Collect the ordered ``doc_ids``, ``lengths`` and concatenated ``ids`` per ``sequence_id``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", "pieces.doc_id", "pieces.length", concatenated_ids)
        .toDF("sequence_id", "doc_ids", "lengths", "ids")
    )


def fit_windows(
    lengths: np.ndarray, capacity: int, extra_window_ratio: float = inf
) -> np.ndarray:
    """Assign each length a window, adding windows until none overflows or the limit is reached."""
    num_windows = min_windows = ceil(lengths.sum() / capacity)
    while True:
        windows = karmarkar_karp_partition(lengths.tolist(), num_windows)
        overflow = _rebalance_windows(lengths, windows, capacity)
        if (
            not overflow
            or num_windows - min_windows >= min_windows * extra_window_ratio
        ):
            return windows
        num_windows += 1


def karmarkar_karp_partition(lengths: list[int], num_windows: int) -> np.ndarray:
    """Assign each length to one of ``num_windows`` windows so that their loads are nearly equal.

    Each length starts as its own partial partition. The two with the largest imbalance are merged,
    pairing the lightest windows of one with the heaviest of the other, until only one remains.
    """
    # A partition stores only its non-empty windows, as (load, members) in ascending order.
    heap = [
        (-length, index, [(length, [index])]) for index, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        smaller, merged = sorted((first, second), key=len)
        num_pairs = max(0, len(merged) + len(smaller) - num_windows)
        pairs = zip(merged[:num_pairs], reversed(smaller[:num_pairs]))
        combined = [
            (light[0] + heavy[0], light[1] + heavy[1]) for light, heavy in pairs
        ]
        del merged[:num_pairs]
        for window in combined + smaller[num_pairs:]:
            insort(merged, window)
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], tiebreaker, merged))
    windows = np.empty(len(lengths), np.int64)
    for window_id, (_, members) in enumerate(heap[0][2] if heap else ()):
        windows[members] = window_id
    return windows


def _rebalance_windows(lengths: np.ndarray, windows: np.ndarray, capacity: int) -> int:
    """Swap pieces of overfull windows for shorter ones in place; return the remaining overflow."""
    free_space = capacity - np.bincount(windows, lengths).astype(np.int64)
    for window in np.argsort(free_space, kind="stable")[
        : np.count_nonzero(free_space < 0)
    ]:
        while free_space[window] < 0:
            members = np.flatnonzero(windows == window)
            length_diffs = lengths[members, None] - lengths
            valid_swaps = np.flatnonzero(
                (length_diffs > 0) & (length_diffs <= free_space[windows])
            )
            if not len(valid_swaps):
                break
            best_swap = valid_swaps[
                np.abs(length_diffs.take(valid_swaps) + free_space[window]).argmin()
            ]
            row, other = divmod(best_swap, len(lengths))
            free_space[window] += length_diffs[row, other]
            free_space[windows[other]] -= length_diffs[row, other]
            windows[members[row]], windows[other] = windows[other], window
    return int(-free_space[free_space < 0].sum())


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(offsets)
    piece_indices, piece_offsets = ragged_ranges(0, -(-doc_tokens // capacity))
    doc_indices = row_numbers(piece_offsets)
    starts = piece_indices * capacity
    bounds = np.append(offsets[doc_indices] + starts, len(token_ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(bounds),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary(token_ids, bounds),
        }
    )


def _assign_windows(
    pieces: pa.Table, first_window: int, capacity: int, extra_window_ratio: float
) -> pa.Table:
    packed_tables = []
    while len(pieces):
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        pieces = pieces.sort_by(sort_keys)
        lengths = pieces["length"].to_numpy()
        num_full = np.count_nonzero(lengths == capacity)
        shared_windows = num_full + fit_windows(
            lengths[num_full:], capacity, extra_window_ratio
        )
        windows = first_window + np.concatenate([np.arange(num_full), shared_windows])

        window_order = np.argsort(windows, kind="stable")
        windows = windows[window_order]
        global_offsets = lengths_to_offsets(lengths[window_order])[:-1]
        offsets = global_offsets - global_offsets[np.searchsorted(windows, windows)]
        heads, tails = _split_pieces(
            pieces.take(window_order), (capacity - offsets).clip(0)
        )
        heads = heads.append_column("sequence_id", [windows]).append_column(
            "offset", [offsets]
        )
        packed_tables.append(heads.filter(offsets < capacity))
        pieces = tails.filter(tails["length"].to_numpy() > 0)
        first_window = windows[-1] + 1
    return pa.concat_tables(packed_tables)


def _split_pieces(
    pieces: pa.Table, free_space: np.ndarray
) -> tuple[pa.Table, pa.Table]:
    """Split each piece into a head that fits its ``free_space`` and a tail. Either may be empty."""
    token_ids, bounds = from_binary(pieces["ids"], "<u4")
    head_lengths = np.minimum(np.diff(bounds), free_space)
    bounds = np.insert(bounds, np.arange(1, len(bounds)), bounds[:-1] + head_lengths)
    parts = to_binary(token_ids, bounds)

    def select_part(part_index: int) -> pa.Table:
        rows = np.arange(part_index, len(parts), 2)
        start = pieces["start"].to_numpy() + part_index * head_lengths
        updated_columns = {
            "start": start,
            "length": np.diff(bounds)[rows],
            "ids": parts.take(rows),
        }
        return pa.table(
            dict(zip(pieces.column_names, pieces.columns)) | updated_columns
        )

    return select_part(0), select_part(1)
