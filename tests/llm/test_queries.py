"""Test the full-table queries against their reference SQL or the ``tokenizers`` library."""

import hashlib
import zlib

import numpy as np
import pytest

from grantloom.llm import queries
from tests.llm.samples import texts_by_id, reference_token_ids
from tests.llm.test_jaccard import brute_force
from tests.support import assert_matches_sql, assert_same_rows, data_folder, read_rows


@pytest.fixture(scope="module")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def texts(small):
    return texts_by_id(row[:2] for row in read_rows(small, "documents"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["nearest_embeddings", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, generated, query, statement):
    assert_matches_sql(query(spark, generated), generated, statement)


def test_near_duplicate_classes(spark, small, texts):
    components_df = queries.near_duplicate_classes(spark, small)
    assert_same_rows(components_df, brute_force(texts.items(), 3, 0.9))


def test_bpe_digests(spark, small, texts):
    def build_expected_row(doc_id, text):
        ids = reference_token_ids(queries.BYTE_VOCABULARY, text)
        hash_inputs = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    assert_same_rows(
        queries.bpe_round_trip(spark, small),
        map(build_expected_row, texts, texts.values()),
    )


def test_shard_checksums(spark, small, texts):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*reference_token_ids(queries.WORD_VOCABULARY, text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_shard_contents(spark, small), expected)
