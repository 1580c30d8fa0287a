"""Test wavelet matrices and shard files against plain lists of token IDs."""

import numpy as np
import pytest
import zstandard

from grantloom.errors import GrantloomError, MissingInputError
from grantloom.llm.queries import WORD_VOCABULARY
from grantloom.llm.token_shards import Shard, TokenShards, write_token_shards
from grantloom.llm.tokens import vocabulary_file
from grantloom.llm.wavelet import WaveletMatrix
from tests.llm.samples import (
    texts_by_id,
    documents,
    reference_token_ids,
    edge_case_documents,
    random_text,
    table,
    unpack_ids,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("largest", [0, 5, 255, 70_000, (1 << 32) - 1])
def test_wavelet_matrix_queries_match_numpy(length, largest):
    ids = np.random.default_rng(length).integers(largest + 1, size=length)
    matrix = WaveletMatrix.of(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(length)), ids)
    for token in [-1, 0, largest, 2 * largest + 2, *ids[:3].tolist()]:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == (ids == token).sum()
        start, end = length // 3, length // 2
        assert matrix.count(token, start, end) == (ids[start:end] == token).sum()


def test_shard_is_compressed_and_corruption_is_detected():
    ids = np.random.default_rng(0).zipf(1.5, 100_000) % 50_000
    content = Shard(
        np.array([7]), np.array([0, len(ids)]), WaveletMatrix.of(ids)
    ).to_bytes()
    assert len(content) < len(ids)
    # Deliberately corrupt the serialized shard.
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(content[:-9] + bytes([content[-9] ^ 1]) + content[-8:])
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_bytes(content[1:])


def test_reads_and_searches_token_stream_across_shards(spark, tmp_path):
    rows = [
        (n * 7 % 200, random_text(n, n)) for n in range(200)
    ] + edge_case_documents()
    shard_dir = f"{tmp_path}/my shards"
    vocab_path = vocabulary_file(WORD_VOCABULARY)
    write_token_shards(
        documents(spark, rows), vocab_path, 1, shard_dir, shard_tokens=1000
    )
    shards = TokenShards(spark, shard_dir)

    stream, expected_docs, locations = [], [], []
    for doc_id, text in texts_by_id(rows).items():
        ids = [*reference_token_ids(WORD_VOCABULARY, text), 1]
        expected_docs.append((doc_id, len(stream), len(ids), ids))
        locations += [
            (len(stream) + offset, doc_id, offset) for offset in range(len(ids))
        ]
        stream += ids
    token = stream[5]
    valid_positions = [0, *range(3, len(stream), 997), len(stream) - 1]
    positions_df = table(
        spark,
        [(pos,) for pos in [*valid_positions, 0, -1, len(stream), None]],
        "position long",
    )

    assert shards.index.count() > 10
    assert_same_rows(
        [(*r[:3], unpack_ids(r.ids)) for r in shards.documents().collect()],
        expected_docs,
    )
    assert_same_rows(
        shards.count([1, token, 2]), [(t, stream.count(t)) for t in (1, token, 2)]
    )
    assert_same_rows(
        shards.occurrences(token), [loc for loc in locations if stream[loc[0]] == token]
    )
    assert_same_rows(
        shards.tokens_at(positions_df), {(pos, stream[pos]) for pos in valid_positions}
    )
    with pytest.raises(GrantloomError, match="not empty"):
        write_token_shards(documents(spark, rows), vocab_path, 1, shard_dir)


def test_empty_input_writes_empty_index_and_missing_index_raises(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []), vocabulary_file(WORD_VOCABULARY), 1
    )
    assert shards.documents().collect() == []
    with pytest.raises(MissingInputError, match="index"):
        TokenShards(spark, str(tmp_path))
