"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from grantloom.llm import jaccard
from grantloom.llm.jaccard import drop_near_duplicates, similarity_classes
from tests.llm.samples import (
    texts_by_id,
    documents,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force(rows, shingle_size, threshold):
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    min_similarity = Fraction(str(threshold))
    neighbors = {doc_id: set() for doc_id in shingles}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in ((a, b) for a in shingles for b in shingles if a < b):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbors[a].add(b)
            neighbors[b].add(a)
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), len(neighbors[doc_id]))
        for doc_id in shingles
    ]


def generate_near_duplicates(seed):
    """Generate edited copies and templated texts, many near the threshold and some with boilerplate."""
    rng, texts = random.Random(seed), []
    for cluster_id, num_copies in enumerate([150, 30, 9, *[3, 2, 1] * 12]):
        texts.append(
            random_text(
                cluster_id, rng.choice([4, 30, 90]), rng.choice([6, 5000])
            ).split()
        )
        base_index = len(texts) - 1
        for _ in range(num_copies):
            words = list(texts[rng.choice([base_index, -1])])
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = random_text(
                    rng.random(), rng.randrange(2)
                ).split()
            texts.append(words)
    for length in (12, 25, 45, 70):
        template = random_text(-length, length).split()
        texts += [template] * (length % 2) + [
            [*template, f"blank{length}-{n}"] for n in (0, 0, 1, 2, 3, 4)
        ]
    rng.shuffle(texts)
    suffixes = ["", " ALL rights are reserved"]
    return [
        (doc_id, " ".join(words) + rng.choice(suffixes))
        for doc_id, words in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("words", "threshold", "block_entries"),
    [(3, 0.9, 2000), (5, 0.8, 1 << 17), (1, 0.5, 20_000), (2, 1.0, 600)],
)
def test_components_and_link_counts_match_brute_force(
    spark, words, threshold, block_entries
):
    rows = generate_near_duplicates(words) + edge_case_documents()
    options = {"block_entries": block_entries, "chunk_bytes": 30_000}
    components_df = similarity_classes(
        documents(spark, rows), words, threshold, **options
    )
    assert_same_rows(components_df, brute_force(rows, words, threshold))


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (2, 0.7)])
def test_components_match_brute_force_without_link_counts(spark, words, threshold):
    rows = generate_near_duplicates(words)
    components_df = similarity_classes(
        documents(spark, rows), words, threshold, False, 3000
    )
    assert_same_rows(
        components_df, [row[:3] for row in brute_force(rows, words, threshold)]
    )


def test_block_multiplications_scale_linearly_with_cluster_size(spark, monkeypatch):
    words = [f"w{n}" for n in range(200)]
    pair_counts = []
    original_multiply = jaccard._multiply
    deletions = combinations(range(0, 200, 5), 2)
    texts = (
        " ".join(word for pos, word in enumerate(words) if pos not in deleted)
        for deleted in deletions
    )

    def multiply_spy(blocks_df, pairs_df, min_similarity):
        pair_counts.append(pairs_df.count())
        return original_multiply(blocks_df, pairs_df, min_similarity)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    docs_df = documents(spark, enumerate(texts))
    components_df = similarity_classes(
        docs_df, count_links=False, block_entries=10 * 512
    )
    assert collect_tuples(components_df, "component_id") == [(0,)] * 780
    # There are about 78 blocks, so an all-pairs comparison would need over 3000 multiplications.
    assert sum(pair_counts) < 2 * 78


def test_transitive_matches_at_exact_threshold_keep_full_row_with_min_id(spark):
    words = [f"w{n}" for n in range(40)]
    chain = [(20 - n, " ".join(words[n : n + 13])) for n in range(12)]
    docs_df = documents(
        spark, [*chain, (30, " ".join(words[13:26])), (31, None), (32, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "row")) == [
        (doc_id, "extra") for doc_id in (9, 30, 31, 32)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert_same_rows(
        similarity_classes(documents(spark, rows)), brute_force(rows, 5, 0.8)
    )
