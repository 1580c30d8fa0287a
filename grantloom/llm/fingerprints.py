"""Lempel-Ziv fingerprints, which measure text similarity by compression dictionary overlap.

A text's UTF-8 bytes are parsed into phrases, each the shortest one not yet in its dictionary. The
fingerprint is the smallest hashes of that phrase set (Raff and Nicholas, "An alternative to NCD
for large sequences, Lempel-Ziv Jaccard distance", 2017). The method is language-agnostic and
requires no tokenization.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    lpad,
    sort_array,
    transform,
    try_divide,
)

from grantloom.llm import corpus
from grantloom.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    ragged_ranges,
    row_numbers,
    run_offsets,
    to_list,
)
from grantloom.llm.batches import MB, slice_by_bytes
from grantloom.llm.words import hash_spans

# The standard error of the similarity estimate is at most 0.5 / sqrt(size).
SIGNATURE_SIZE = 128
_HASH_BITS = 31


def add_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add ``output_col`` with the ``size`` smallest phrase hashes of each text, sorted ascending.

    A text with fewer phrases keeps them all, so null and empty texts produce an empty list.
    Identical texts have identical fingerprints. Long texts are not truncated, and the dictionary
    grows sublinearly with text length. An existing ``output_col`` is replaced and other columns are
    preserved. Rows map one-to-one, so duplicates are kept and empty input produces empty output.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_signatures(texts[rows], size)
                for rows in slice_by_bytes(texts, MB)
            ]
        )

    corpus.limit_batch_bytes(docs.sparkSession)
    return docs.withColumn(
        output_col, arrow_udf(fingerprint_batch, "array<int>")(text_col)
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints.

    This is the fraction of the union's smallest hashes found in both, or 1 if both are empty.
    """
    bottom_k = F.slice(sort_array(array_union(left, right)), 1, size)
    shared = array_intersect(bottom_k, array_intersect(left, right))
    return coalesce(try_divide(F.size(shared), F.size(bottom_k)), lit(1.0))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hexadecimal string with eight digits per hash."""
    return concat_ws(
        "", transform(fingerprint, lambda value: lpad(F.hex(value), 8, "0"))
    )


def phrase_bounds(text: bytes) -> list[int]:
    """Return the text's phrase offsets, ignoring trailing bytes that repeat a known phrase."""
    bounds = [0]
    node = trie = {}
    for end, byte in enumerate(text, 1):
        if byte in node:
            node = node[byte]
        else:
            node[byte] = {}
            node = trie
            bounds.append(end)
    return bounds


def compute_signatures(texts: pa.Array, size: int) -> pa.Array:
    """Compute the fingerprint of each text in a non-empty batch."""
    data, offsets = from_binary(texts)
    phrase_offsets = [
        start + np.array(phrase_bounds(data[start:end].tobytes()), np.int64)
        for start, end in pairwise(offsets)
    ]
    starts = np.concatenate([bounds[:-1] for bounds in phrase_offsets])
    ends = np.concatenate([bounds[1:] for bounds in phrase_offsets])
    hashes = (hash_spans(data, starts, ends) >> (64 - _HASH_BITS)).view(np.int64)
    rows = row_numbers(
        lengths_to_offsets([len(bounds) - 1 for bounds in phrase_offsets])
    )
    keys = np.sort(rows << _HASH_BITS | hashes)
    keys = keys[run_offsets(keys)[:-1]]
    row_offsets = np.searchsorted(keys, np.arange(len(offsets)) << _HASH_BITS)
    indices, output_offsets = ragged_ranges(
        row_offsets[:-1], np.diff(row_offsets).clip(max=size)
    )
    return to_list(
        (keys[indices] & ((1 << _HASH_BITS) - 1)).astype(np.int32), output_offsets
    )
