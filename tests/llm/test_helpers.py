"""Test word splitting and hashing, the word cache, hash arrays and document deduplication."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC
from tokenizers.pre_tokenizers import WhitespaceSplit

from grantloom.errors import MissingInputError
from grantloom.llm import hash_arrays
from grantloom.llm.arrays import to_list
from grantloom.llm.batches import slice_by_bytes
from grantloom.llm.corpus import deduplicate_documents
from grantloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from grantloom.llm.tokens import DocumentEncoder, vocabulary_file
from grantloom.llm.words import WordCache, hash_words
from tests.llm import samples
from tests.support import collect_tuples

PIECES = st.sampled_from([*"aAbé \t\n\0\x85", "abcdefg", "z" * 31])
ACCENTS = "\N{COMBINING DIAERESIS}\N{COMBINING CARON}\N{COMBINING DOT ABOVE}"
FRAGMENTS = st.sampled_from(
    [*"aSsIJT'.,!-1 \n\xa0İΣ", *ACCENTS, "<|endoftext|>", "<|EndOfText|>"]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=12).map("".join), max_size=8)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.booleans())
def test_hashes_are_equal_iff_words_are_equal(texts, lower):
    hashes, offsets = hash_words(
        pa.array(["sliced off", *texts], pa.string())[1:], lower
    )
    rows = [samples.split_words(text, lower) for text in texts]
    words = [word for row in rows for word in row]
    assert np.diff(offsets).tolist() == list(map(len, rows))
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_slice_by_bytes_covers_all_rows():
    texts = pa.array(["aaa", None, "bbb", "c" * 20, "d", ""])
    assert [(batch.start, batch.stop) for batch in slice_by_bytes(texts, 5)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_small_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(WordCache, "SLOTS", 1024)
    encoder = DocumentEncoder(samples.library_tokenizer(name).to_str(), end_id=7)
    for seed in range(5):
        texts = [*samples.EDGE_CASE_TEXTS, samples.random_text(seed, 400)]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [row.tolist() for row in np.split(ids, offsets[1:-1])]
        assert actual == [
            [*samples.reference_token_ids(name, text), 7] for text in texts
        ]


@pytest.fixture(scope="module", params=["as given", "white space only", "keeps case"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(vocabulary_file(WORD_VOCABULARY))
    if request.param == "white space only":
        tokenizer.pre_tokenizer = WhitespaceSplit()
    if request.param == "keeps case":
        tokenizer.normalizer = NFC()
    return tokenizer, DocumentEncoder(tokenizer.to_str(), end_id=7)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.lists(FRAGMENTS, max_size=14).map("".join), max_size=6))
def test_per_word_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert (
        to_list(*encoder.encode(pa.array(texts, pa.string()))).to_pylist() == expected
    )


def test_vocabulary_file_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        vocabulary_file("any.json")


@pytest.mark.parametrize(
    ("count", "bits"), [(0, 48), (1, 48), (5000, 48), (5000, 34), (200, 8)]
)
def test_mapped_shard_finds_only_stored_keys(tmp_path, count, bits):
    lookup_keys = np.unique(
        np.random.default_rng(0).integers(1 << bits, size=2 * count + 2)
    )
    keys = lookup_keys[1::2][:count]
    (tmp_path / "shard").write_bytes(
        hash_arrays.serialize_shard(keys, [keys % 700 + 1, keys % 3 / 4])
    )
    actual = hash_arrays.MappedShard(str(tmp_path / "shard")).find(lookup_keys)
    expected = (
        np.column_stack([lookup_keys % 700 + 1, lookup_keys % 3 / 4])
        * np.isin(lookup_keys, keys)[:, None]
    )
    assert np.array_equal(actual, expected)


def test_deduplication_keeps_max_text_per_id_and_all_columns(spark):
    docs_df = samples.documents(
        spark, [(1, "a"), (1, None), (1, "b"), (None, "c"), (2, None)]
    )
    deduplicated_df = deduplicate_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "text")) == [
        (1, "b"),
        (2, None),
    ]
