"""Test substring deduplication against a brute-force index of every sliding window."""

import random
from itertools import groupby

import pytest

from grantloom.llm.substrings import remove_repeated_substrings
from tests.llm.samples import (
    texts_by_id,
    documents,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force(rows, window):
    first_doc_ids = {}
    for doc_id, text in texts_by_id(rows).items():
        words = split_words(text)
        duplicate_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + window] = [True] * window
        spans = [
            list(run)
            for is_dup, run in groupby(range(len(words)), duplicate_mask.__getitem__)
            if is_dup
        ]
        remaining_words = [
            word for word, is_dup in zip(words, duplicate_mask) if not is_dup
        ]
        yield doc_id, len(words), sum(duplicate_mask), [
            (span[0], span[-1] + 1) for span in spans
        ], remaining_words


def generate_overlapping_texts(seed, window):
    """Generate texts from spans of earlier texts, with span lengths near and well above the window size."""
    rng = random.Random(seed)
    texts = [random_text(seed, 900).split(), ["la"] * 3 * window, ["ab", "Ab"] * window]
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            words += source[
                start : start + rng.choice([window // 2 + 2, window - 1, window, 400])
            ]
            words += random_text(rng.random(), rng.randrange(3), 4).split()
        texts.append(words)
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([" ", "\n\t"]).join(words))
        for doc_id, words in enumerate(texts)
    ]


@pytest.mark.parametrize("window", [1, 7, 50])
def test_removed_substrings_match_brute_force(spark, window):
    rows = generate_overlapping_texts(window, window) + edge_case_documents()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.repeats, split_words(row.text))
        for row in remove_repeated_substrings(
            documents(spark, rows), window, chunk_bytes=40_000
        ).collect()
    ]
    assert_same_rows(actual, brute_force(rows, window))


def test_preserves_whitespace_nulls_and_other_columns(spark):
    rows = [
        (1, "a b c a b c"),
        (2, " x\n\na  b\tc y\r\nz "),
        (3, "é a b c"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = remove_repeated_substrings(
        documents(spark, rows), window=3
    ).orderBy("doc_id")
    expected_texts = ["a b c a b c", " x\n\ny\r\nz ", "é ", None, ""]
    assert collect_tuples(deduplicated_df, "text", "start") == [
        (text, "extra") for text in expected_texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
