"""Test byte-level BPE against the ``tokenizers`` library."""

import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantloom.llm import bpe
from grantloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from grantloom.llm.tokens import vocabulary_file
from tests.llm.samples import (
    documents,
    reference_token_ids,
    library_tokenizer,
    edge_case_documents,
    random_text,
    table,
)
from tests.support import assert_same_rows, collect_tuples

FRAGMENTS = [
    *"'stmdS \t\n\r\x1c\x85\xa01²!aé日🙂",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(vocabulary_file(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=12))
def test_encode_matches_reference_tokenizer(encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [reference_token_ids(BYTE_VOCABULARY, text) for text in texts]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)), max_size=5)
)
def test_decode_matches_reference_tokenizer(vocabulary, rows):
    actual = vocabulary.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist()
    assert actual == library_tokenizer(BYTE_VOCABULARY).decode_batch(
        rows, skip_special_tokens=False
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    long_words = [
        "a" * 100_001,
        "=" * 777,
        " " * 500 + "x",
        random_text(1, 2000).replace(" ", ""),
    ]
    long_words.append(
        "".join(random.Random(0).choices(string.ascii_lowercase, k=1_000_000))
    )
    rows = [*edge_case_documents(), *enumerate(long_words)]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert_same_rows(
        decoded_df.select("doc_id", "ids", "decoded", "size"),
        [
            (doc_id, reference_token_ids(BYTE_VOCABULARY, text), text or "", "extra")
            for doc_id, text in rows
        ],
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = table(spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>")
    assert collect_tuples(bpe.decode(df, vocabulary), "decoded") == [
        ("",),
        ("",),
        ("ab",),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(vocabulary_file(WORD_VOCABULARY))
