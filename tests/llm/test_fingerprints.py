"""Test Lempel-Ziv fingerprints against exact phrase sets."""

from itertools import pairwise

import pytest

from grantloom.llm.fingerprints import (
    add_fingerprints,
    fingerprint_to_hex,
    estimate_jaccard,
    phrase_bounds,
)
from tests.llm.samples import documents, edge_case_documents, random_text, table


def extract_phrases(text):
    phrases, phrase = set(), b""
    for byte in (text or "").encode():
        phrase += bytes([byte])
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = b""
    return phrases


def test_each_phrase_is_shortest_unseen_prefix():
    text = b"aababcabcab"
    actual = [text[start:end] for start, end in pairwise(phrase_bounds(text))]
    assert actual == [b"a", b"ab", b"abc", b"abca", b"b"]


def test_jaccard_estimate_is_exact_for_small_sets_and_approximate_for_large_sets(spark):
    long_text = random_text(0, 20_000)
    pairs = [
        (None, ""),
        ("", "a"),
        ("aab", "aac"),
        ("größer", "größte"),
        (long_text, long_text),
    ]
    pairs += [
        (long_text, long_text[:pos] + long_text[pos:].upper())
        for pos in range(0, len(long_text), 10_000)
    ]
    pairs_df = table(spark, pairs, "a string, b string")
    fingerprints_df = add_fingerprints(
        add_fingerprints(pairs_df, "a", "of_a"), "b", "of_b"
    )
    for a, b, estimate in fingerprints_df.select(
        "a", "b", estimate_jaccard("of_a", "of_b")
    ).collect():
        union_size = len(extract_phrases(a) | extract_phrases(b))
        exact = (
            len(extract_phrases(a) & extract_phrases(b)) / union_size
            if union_size
            else 1
        )
        assert estimate == pytest.approx(
            exact, abs=0.15 if union_size > 128 and a != b else 0
        )


def test_preserves_edge_case_rows_and_fingerprints_deterministically(spark):
    rows, hex_by_text = edge_case_documents(), {}
    fingerprints_df = add_fingerprints(documents(spark, rows)).withColumn(
        "hex", fingerprint_to_hex("fingerprint")
    )
    actual = fingerprints_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert len(set(row.fingerprint)) == min(128, len(extract_phrases(row.text)))
        assert row.hex == "".join(f"{value:08X}" for value in sorted(row.fingerprint))
        assert (
            hex_by_text.setdefault(row.text or "", row.hex) == row.hex
            and row.size == "extra"
        )


def test_empty_input_returns_no_rows(spark):
    assert add_fingerprints(documents(spark, [])).collect() == []
