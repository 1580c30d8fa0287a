"""Executor-side steps of the Jaccard join, each run on one chunk, shard or pair of blocks."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantloom.llm.arrays import (
    ArrowColumn,
    from_binary,
    from_list,
    hash_pairs,
    lengths_to_offsets,
    ragged_ranges,
    row_numbers,
    row_sums,
    run_offsets,
    to_binary,
    to_list,
)
from grantloom.llm.messages import (
    KEY_BITS,
    MESSAGE_SCHEMA,
    hash_to_key,
    decode_messages,
    encode_messages,
)
from grantloom.llm.words import hash_words

FREQUENCY_REQUEST_SCHEMA = f"{MESSAGE_SCHEMA}, chunk int"
FREQUENCY_RESPONSE_SCHEMA = "chunk int, shard int, frequencies binary"
ROW_SCHEMA = "row long, size long, cluster long, leading int, columns array<long>"
LINK_SCHEMA = "row long, root long, links long"

# Frequencies only determine column order, so those above roughly this value are log-scaled.
_EXACT_FREQUENCY = 1 << 14
# Columns that contribute to more than _SPARSE_CELLS cells of a product use dense multiplication,
# in batches of _DENSE_COLUMNS.
_SPARSE_CELLS = 64
_DENSE_COLUMNS = 2048


def shingle_entries(
    texts: ArrowColumn, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs, sorted by hash."""
    hashes, offsets = hash_words(texts, lower=True)
    counts = np.diff(offsets)
    # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    shingles = padded
    for shift in range(1, shingle_size):
        shingles = hash_pairs(shingles[:-1], padded[shift:])
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(counts))
    indices, bounds = ragged_ranges(
        starts, np.maximum(counts - shingle_size + 1, counts > 0)
    )
    order = np.argsort(shingles[indices], kind="stable")
    shingles = shingles[indices[order]]
    rows = row_numbers(bounds)[order]
    distinct_idx = run_offsets(shingles, rows)[:-1]
    return shingles[distinct_idx], rows[distinct_idx]


def build_frequency_requests(
    chunk: pa.Table, shingle_size: int, num_shards: int
) -> pa.Table:
    """Build per-shard requests containing each shingle's document frequency within the chunk."""
    shingles, _ = shingle_entries(_drop_exact_duplicates(chunk)["text"], shingle_size)
    bounds = run_offsets(shingles)
    requests = pa.table(
        encode_messages(
            shingles[bounds[:-1]], np.diff(bounds).astype("<u4"), num_shards
        )
    )
    return requests.append_column("chunk", pa.repeat(chunk["chunk"][0], len(requests)))


def answer_frequencies(questions: pa.Table) -> pa.Table:
    """Return the corpus-wide document frequencies for each chunk, in request order."""
    keys, counts, offsets = decode_messages(questions, "<u4")
    order = np.argsort(keys)
    bounds = run_offsets(keys[order])
    totals = row_sums(counts[order], bounds)
    frequencies = np.empty(len(keys), "<u2")
    scaled = np.minimum(totals, _EXACT_FREQUENCY + 256 * np.log2(totals)).astype("<u2")
    frequencies[order] = np.repeat(scaled, np.diff(bounds))
    routing_keys = questions.select(["chunk", "shard"])
    return routing_keys.append_column("frequencies", to_binary(frequencies, offsets))


def build_rows(
    chunk: pa.Table, responses: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    """Return each text's shingle set ``size`` and, if a match is possible, its shared ``columns``.

    A column id stores its frequency in the high bits, so columns sort from rare to frequent.
    Any match must share one of the first ``leading`` columns (prefix filtering).
    """
    docs = _drop_exact_duplicates(chunk)
    shingles, rows = shingle_entries(docs["text"], shingle_size)
    doc_frequencies, _ = from_binary(responses.sort_by("shard")["frequencies"], "<u2")
    frequencies = np.repeat(doc_frequencies, np.diff(run_offsets(shingles)))

    sizes = np.bincount(rows, minlength=len(docs))
    num_shared = np.bincount(rows[frequencies > 1], minlength=len(docs))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    num_shared[num_shared < min_overlap] = 0
    shared = np.flatnonzero((frequencies > 1) & (num_shared > 0)[rows])
    columns = frequencies[shared].astype(np.int64) << KEY_BITS | hash_to_key(
        shingles[shared]
    )
    columns = columns[np.lexsort((columns, rows[shared]))]
    offsets = lengths_to_offsets(num_shared)
    return pa.table(
        {
            "row": docs["doc_id"],
            "size": sizes,
            "cluster": pa.array(
                _minhash_clusters(columns, offsets), mask=num_shared == 0
            ),
            "leading": (num_shared - min_overlap + 1).clip(0).astype(np.int32),
            "columns": to_list(columns, offsets),
        }
    )


def link_blocks(block_pairs: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Multiply each pair of ``left`` and ``right`` blocks, and aggregate the links per row."""
    results = []
    self_pair_mask = pc.equal(block_pairs["block"], block_pairs["other"]).to_pylist()
    for left, right, is_self_pair in zip(
        block_pairs["left"], block_pairs["right"], self_pair_mask
    ):
        left = _Block(left.values)
        right = left if is_self_pair else _Block(right.values)
        overlaps = left.overlaps(right)
        unions = left.sizes[:, None] + right.sizes - overlaps
        linked = overlaps * threshold.denominator >= unions * threshold.numerator
        if is_self_pair:
            # The diagonal connects each row to its own column, but is not counted as a link.
            np.fill_diagonal(linked, True)
        left_roots, right_roots = _min_reachable_ids(linked, left.ids, right.ids)
        results.append(
            [left.ids, left_roots, linked @ right.weights - is_self_pair * left.weights]
        )
        if not is_self_pair:
            results.append([right.ids, right_roots, left.weights @ linked])
    rows, roots, links = np.concatenate(results, axis=1)
    return pa.record_batch({"row": rows, "root": roots, "links": links}).filter(
        links > 0
    )


class _Block:
    """A block of incidence matrix rows, stored in a sparse column-major layout."""

    def __init__(self, rows: pa.StructArray):
        self.ids, self.sizes, self.weights = (
            rows.field(name).to_numpy() for name in ("row", "size", "weight")
        )
        columns, offsets = from_list(rows.field("columns"))
        order = np.argsort(columns, kind="stable")
        bounds = run_offsets(columns[order])
        self._starts = bounds[:-1]
        self._heights = np.diff(bounds)
        self._columns = columns[order[self._starts]]
        self._rows = row_numbers(offsets)[order]

    def overlaps(self, other: "_Block") -> np.ndarray:
        """Count the columns that each row of this block shares with each row of ``other``."""
        _, cols, other_cols = np.intersect1d(
            self._columns, other._columns, True, return_indices=True
        )
        is_sparse = self._heights[cols] * other._heights[other_cols] <= _SPARSE_CELLS
        rows, col_idx = self._entries(cols[is_sparse])
        other_rows, entry_idx = other._entries(other_cols[is_sparse][col_idx])
        shape = len(self.ids), len(other.ids)
        cells = rows[entry_idx] * shape[1] + other_rows
        counts = np.bincount(cells, minlength=shape[0] * shape[1]).reshape(shape)
        cols = cols[~is_sparse]
        other_cols = other_cols[~is_sparse]
        for start in range(0, len(cols), _DENSE_COLUMNS):
            batch = slice(start, start + _DENSE_COLUMNS)
            counts += (
                self._dense(cols[batch]) @ other._dense(other_cols[batch]).T
            ).astype(np.int64)
        return counts

    def _entries(self, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row of each entry in the given columns, and its column's index in ``cols``."""
        indices, offsets = ragged_ranges(self._starts[cols], self._heights[cols])
        return self._rows[indices], row_numbers(offsets)

    def _dense(self, cols: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.ids), len(cols)), np.float32)
        matrix[self._entries(cols)] = 1
        return matrix


def _drop_exact_duplicates(chunk: pa.Table) -> pa.Table:
    duplicate_ids = chunk["doc_id"].filter(chunk["text"].is_null())
    return chunk.filter(pc.invert(pc.is_in(chunk["doc_id"], duplicate_ids)))


def _minhash_clusters(columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one MinHash per row, which near-duplicates tend to share. Affects only performance.

    Columns far more frequent than the row's median are skipped, because boilerplate would
    cluster unrelated rows together.
    """
    rows = row_numbers(offsets)
    frequencies = columns >> KEY_BITS
    median_idx = (offsets[:-1] + offsets[1:]) // 2
    is_typical = frequencies <= 2 * frequencies[median_idx[rows]]
    clusters = np.full(len(median_idx), 1 << KEY_BITS)
    np.minimum.at(clusters, rows[is_typical], hash_to_key(columns[is_typical]))
    return clusters


def _min_reachable_ids(
    linked: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id in the connected component of each row and column of ``linked``."""
    while True:
        right = np.minimum(right, np.where(linked, left[:, None], right).min(axis=0))
        new_left = np.minimum(left, np.where(linked, right, left[:, None]).min(axis=1))
        if np.array_equal(new_left, left):
            return left, right
        left = new_left
