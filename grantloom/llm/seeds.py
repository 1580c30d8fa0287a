"""Executor-side steps of substring deduplication, each run on a bounded amount of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantloom.llm.arrays import (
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
    to_struct,
)
from grantloom.llm.words import find_words, hash_words

# The windows that selected an anchor start between ``nearest`` and ``farthest`` words before it.
ANCHOR_SCHEMA = "anchor long, doc_id long, position int, nearest int, farthest int"
# A row holds a chunk's confirmed duplicate spans, or its candidates for one ``unmatched`` window.
MATCH_SCHEMA = (
    "chunk int, unmatched long, first_doc long, last_doc long, stretches binary"
)
REPEAT_SCHEMA = "doc_id long, starts array<long>, ends array<long>"
DEDUPLICATED_TEXT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start:long,end:long>>"

PAGE_WORDS = 256
# Sentinel page number for a row that holds a document's full text.
WHOLE_TEXT = -1

_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])


def anchor_length(window: int) -> int:
    """Return the anchor length: long enough for few chance matches, short enough to be sparse."""
    return (window + 1) // 2


def winnow(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Select the leftmost n-gram with the minimum hash in each window as its anchor."""
    word_hashes, offsets = hash_words(docs["text"], lower=False)
    ngram_hashes = _sliding_reduce(word_hashes, anchor_length(window), hash_pairs)
    sort_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    min_keys = _sliding_reduce(
        sort_keys, window - anchor_length(window) + 1, np.minimum
    )
    window_starts, _ = ragged_ranges(
        offsets[:-1], (np.diff(offsets) - window + 1).clip(0)
    )
    window_anchors = min_keys[window_starts].astype(np.uint32)
    run_bounds = run_offsets(window_anchors)
    positions = window_anchors[run_bounds[:-1]].astype(np.int64)
    doc_idx = np.searchsorted(offsets, positions, "right") - 1
    return pa.record_batch(
        {
            "anchor": ngram_hashes[positions].view(np.int64),
            "doc_id": docs["doc_id"].take(doc_idx),
            "position": (positions - offsets[doc_idx]).astype(np.int32),
            "nearest": (positions - window_starts[run_bounds[1:] - 1]).astype(np.int32),
            "farthest": (positions - window_starts[run_bounds[:-1]]).astype(np.int32),
        }
    )


def extend_seeds(passages: pa.Table, seeds: pa.Table, window: int) -> pa.Table:
    """Extend each seed across the windows that selected it; adjacent seeds cover the rest.

    ``passages`` holds the documents containing the seeds and the pages of their source documents.
    """
    seed_cols = {
        name: seeds[name].to_numpy().astype(np.int64) for name in seeds.column_names
    }
    referenced_ids = pa.array(
        np.concatenate([seed_cols["doc_id"], seed_cols["source"]])
    )
    chunk_id, passages = passages["chunk"][0], passages.filter(
        pc.is_in(passages["doc_id"], referenced_ids)
    )
    word_hashes, offsets = hash_words(passages["text"], lower=False)
    target_rows = _find_passages(passages, seed_cols["doc_id"], WHOLE_TEXT)
    source_rows = _find_passages(passages, seed_cols["source"], seed_cols["page"])
    target_pos = offsets[target_rows] + seed_cols["position"]
    source_pos = (
        offsets[source_rows]
        + seed_cols["source_position"]
        - passages["first_word"].to_numpy()[source_rows]
    )

    left_limit = np.minimum(seed_cols["farthest"], source_pos - offsets[source_rows])
    right_limit = np.minimum(
        window - seed_cols["nearest"], offsets[source_rows + 1] - source_pos
    )
    left = _match_lengths(word_hashes, target_pos - 1, source_pos - 1, -1, left_limit)
    right = _match_lengths(word_hashes, target_pos, source_pos, 1, right_limit)
    is_repeat = (left + right >= window) & (seed_cols["doc_id"] != seed_cols["source"])
    doc_idx, starts, ends = _merge_spans(
        target_rows[is_repeat],
        (target_pos - left)[is_repeat],
        (target_pos + right)[is_repeat],
    )

    distances, seed_offsets = ragged_ranges(
        seed_cols["nearest"], seed_cols["farthest"] - seed_cols["nearest"] + 1
    )
    seed_idx = row_numbers(seed_offsets)
    is_unmatched = (distances > left[seed_idx]) | (window - distances > right[seed_idx])
    unmatched_starts = (target_pos[seed_idx] - distances)[is_unmatched]
    window_hashes = _sliding_reduce(word_hashes, window, hash_pairs)[
        unmatched_starts
    ].view(np.int64)

    def build_spans(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        doc_ids = passages["doc_id"].to_numpy()[rows]
        doc_offsets = offsets[rows]
        return np.rec.fromarrays(
            [doc_ids, starts - doc_offsets, ends - doc_offsets], _SPAN_DTYPE
        )

    matches = pa.table({"stretches": [build_spans(doc_idx, starts, ends).tobytes()]})
    candidates = _group_by_window(
        window_hashes,
        build_spans(
            target_rows[seed_idx[is_unmatched]],
            unmatched_starts,
            unmatched_starts + window,
        ),
    )
    result = pa.concat_tables([candidates, matches], promote_options="default")
    return result.add_column(0, "chunk", pa.repeat(chunk_id, len(result)))


def maximal_repeats(found: pa.Table) -> pa.Table:
    """Merge a chunk's spans per document, excluding those in each window's ``first_doc``."""
    spans, span_offsets = from_binary(found["stretches"], _SPAN_DTYPE)
    in_first_doc = pc.equal(
        found["first_doc"].take(row_numbers(span_offsets)), spans["doc_id"].copy()
    )
    spans = spans[~np.asarray(in_first_doc.fill_null(False), bool)]
    doc_ids, doc_idx = np.unique(spans["doc_id"], return_inverse=True)
    doc_idx, *ends = _merge_spans(
        doc_idx, (doc_idx << 32) + spans["start"], (doc_idx << 32) + spans["end"]
    )
    starts, ends = (
        to_list(positions - (doc_idx << 32), run_offsets(doc_idx)) for positions in ends
    )
    return pa.table({"doc_id": doc_ids, "starts": starts, "ends": ends})


def cut_repeats(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the words covered by each text's maximal repeats."""
    data, byte_offsets = from_binary(texts)
    word_starts, _, word_offsets = find_words(data, byte_offsets)
    (starts, span_offsets), (ends, _) = from_list(starts), from_list(ends)
    doc_idx = row_numbers(span_offsets)
    word_starts = np.append(word_starts, len(data))
    byte_starts = word_starts[word_offsets[doc_idx] + starts]
    byte_ends = np.minimum(
        word_starts[word_offsets[doc_idx] + ends], byte_offsets[doc_idx + 1]
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduplicated = to_binary(
        data[keep_mask],
        byte_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    nullable_idx = pa.array(np.arange(len(texts)), mask=np.asarray(texts.is_null()))
    return to_struct(
        text=deduplicated.view(pa.string()).take(nullable_idx),
        n_words=np.diff(word_offsets),
        n_removed=row_sums(ends - starts, span_offsets, np.int64),
        repeats=to_list(to_struct(start=starts, end=ends), span_offsets),
    )


def _group_by_window(hashes: np.ndarray, spans: np.ndarray) -> pa.Table:
    """Group spans by window hash, so that even a frequent window yields only one row per chunk."""
    order = np.lexsort((spans["doc_id"], hashes))
    hashes, spans = hashes[order], spans[order]
    run_bounds = run_offsets(hashes)
    return pa.table(
        {
            "unmatched": hashes[run_bounds[:-1]],
            "first_doc": spans["doc_id"][run_bounds[:-1]],
            "last_doc": spans["doc_id"][run_bounds[1:] - 1],
            "stretches": to_binary(spans, run_bounds),
        }
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_passages(
    passages: pa.Table, doc_ids: np.ndarray, pages: np.ndarray | int
) -> np.ndarray:
    """Return the row index in ``passages`` of each (document id, page) pair."""
    unique_ids, doc_idx = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)
    keys = (doc_idx << 32) + passages["page"].to_numpy()
    order = np.argsort(keys)
    return order[
        np.searchsorted(
            keys[order], (np.searchsorted(unique_ids, doc_ids) << 32) + pages
        )
    ]


def _match_lengths(
    word_hashes: np.ndarray,
    target_pos: np.ndarray,
    source_pos: np.ndarray,
    step: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, up to that pair's limit."""
    lengths = np.zeros(len(target_pos), np.int64)
    active, distance = np.flatnonzero(limits > 0), 0
    while len(active):
        shift = step * distance
        active = active[
            word_hashes[target_pos[active] + shift]
            == word_hashes[source_pos[active] + shift]
        ]
        lengths[active] = distance = distance + 1
        active = active[limits[active] > distance]
    return lengths


def _merge_spans(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document. Positions are global across documents."""
    order = np.argsort(starts)
    doc_idx = doc_idx[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    run_bounds = run_offsets(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
    return doc_idx[run_bounds[:-1]], starts[run_bounds[:-1]], ends[run_bounds[1:] - 1]
