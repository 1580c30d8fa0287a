"""Test sequence packing with hand-computed Karmarkar-Karp partitions and exact round trips."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from grantloom.llm.packing import (
    assemble_windows,
    karmarkar_karp_partition,
    fit_windows,
    pack_documents,
)
from grantloom.llm.queries import WORD_VOCABULARY, packed_pieces
from grantloom.llm.tokens import vocabulary_file
from tests.llm.samples import (
    texts_by_id,
    documents,
    reference_token_ids,
    edge_case_documents,
    random_text,
    unpack_ids,
)
from tests.support import assert_same_rows


def pack(docs_df, extra_windows=0):
    return pack_documents(
        docs_df, vocabulary_file(WORD_VOCABULARY), 1, 128, extra_windows, 900
    )


def test_karmarkar_karp_matches_known_partitions():
    lengths = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(karmarkar_karp_partition(lengths, 2), lengths)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(karmarkar_karp_partition(lengths, 3), lengths)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_to_avoid_overflow():
    assert len(set(fit_windows(np.full(30, 51), 100))) == 30


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 100), max_size=80))
def test_no_window_overflows(lengths):
    lengths = np.array(lengths, np.int64)
    assert np.bincount(fit_windows(lengths, 100), lengths).max(initial=0) <= 100


def test_packs_each_token_once_without_gaps_regardless_of_partitioning(spark):
    rows = (
        [(n, random_text(n, n % 150)) for n in range(300)]
        + [(300, "a " * 127)]
        + edge_case_documents()
    )
    pieces_df = pack(documents(spark, rows))
    windows = {
        window.sequence_id: window for window in assemble_windows(pieces_df).collect()
    }
    pieces = pieces_df.collect()
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids = unpack_ids(windows[piece.sequence_id].ids)
        ids_by_doc[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert ids_by_doc == {
        doc_id: [*reference_token_ids(WORD_VOCABULARY, t), 1]
        for doc_id, t in texts_by_id(rows).items()
    }
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    assert all(
        len(window.ids) // 4 == sum(window.lengths) <= 128
        for window in windows.values()
    )
    assert_same_rows(pack(documents(spark, rows).repartition(3)), pieces)


def test_extra_windows_avoid_splits_and_splits_reduce_padding(spark):
    docs_df = documents(spark, [(doc_id, "a " * 69) for doc_id in range(40)])
    aggregations = (
        count("*"),
        count_distinct("sequence_id"),
        F.max(expr("offset + length")),
    )
    assert tuple(pack(docs_df, extra_windows=1).agg(*aggregations).first()) == (
        40,
        40,
        70,
    )
    assert tuple(pack(docs_df).agg(*aggregations).first()) == (58, 24, 128)


def test_window_utilization_is_high(spark, generated):
    pieces_df = packed_pieces(spark, generated)
    num_tokens, num_windows = pieces_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_tokens / (2048 * num_windows) > 0.985


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, [])).collect() == []
