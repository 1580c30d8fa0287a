"""Test the Kneser-Ney model against a dictionary-based implementation of the standard recursion."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grantloom.errors import GrantloomError
from grantloom.llm import language_model
from grantloom.llm.queries import perplexity_scores
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text, split_words

START, END = object(), object()


def ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text, lower=True) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def reference_model(texts, order):
    counts = {order: Counter(ngram for text in texts for ngram in ngrams(text, order))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounted_totals = Counter()
    context_totals = Counter()
    for ngram_counts in counts.values():
        n = Counter(ngram_counts.values())
        discounts = language_model.estimate_discounts(n[1], n[2], n[3], n[4])
        for ngram, count in ngram_counts.items():
            ngram_counts[ngram] -= discounts[min(count, 3)]
            context_totals[ngram[:-1]] += count
            discounted_totals[ngram[:-1]] += ngram_counts[ngram]

    def probability(ngram):
        backoff_prob = probability(ngram[1:]) if ngram[1:] else 1 / (len(counts[1]) + 1)
        total = context_totals[ngram[:-1]]
        backoff_mass = total - discounted_totals[ngram[:-1]]
        return (
            (counts[len(ngram)][ngram] + backoff_mass * backoff_prob) / total
            if total
            else backoff_prob
        )

    return probability


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    texts = [
        random_text(seed, seed % 40, 300) for seed in range(300)
    ] + EDGE_CASE_TEXTS * 2
    texts.append(random_text(1, 30_000))
    held_out = [random_text(seed, 30, 9000) for seed in range(1000, 1020)]
    train_df = documents(spark, [(None, text) for text in texts])
    model = language_model.train(train_df, order, shard_bytes=10_000)
    scored = language_model.score(
        documents(spark, enumerate(texts + held_out)), model
    ).collect()

    probability = reference_model(texts, order)
    unigram_counts = Counter(unigram for text in texts for unigram in ngrams(text, 1))
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    assert model.train_tokens == unigram_counts.total() and len(scored) == len(
        texts + held_out
    )
    for row in scored:
        token_counts = [unigram_counts[unigram] for unigram in ngrams(row.text, 1)]
        expected_score = sum(
            math.log10(probability(ngram)) for ngram in ngrams(row.text, order)
        )
        assert (row.n_tokens, row.n_known, row.size) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            "extra",
        )
        assert row.score == pytest.approx(expected_score, rel=1e-6)
        assert row.perplexity == pytest.approx(
            10 ** (-expected_score / len(token_counts)), rel=1e-5
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )


def test_discounts_use_counts_of_counts_or_fall_back_to_defaults():
    assert language_model.estimate_discounts(8, 4, 2, 1) == [0, 0.5, 1.25, 2]
    assert language_model.estimate_discounts(8, 0, 2, 1) == [0, 0.5, 1, 1.5]
    assert language_model.estimate_discounts(8, 1, 50, 1) == [0, 0.5, 1, 1.5]


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = language_model.train(documents(spark, []))
    assert language_model.score(documents(spark, []), model).collect() == []
    row = language_model.score(documents(spark, [(1, "new words")]), model).first()
    assert (row.n_tokens, row.n_known, row.score, row.base_score) == (3, 0, 0, 0)


def test_saved_model_loads_and_cannot_be_overwritten(spark, tmp_path, monkeypatch):
    docs_df = documents(spark, [(1, "a b a")])
    model_dir = f"{tmp_path}/my model"
    model = language_model.train(docs_df, 2, model_dir)
    assert language_model.load(spark, model_dir) == model
    with pytest.raises(GrantloomError, match="not empty"):
        language_model.train(docs_df, 2, model_dir)

    scores_from_mount = language_model.score(docs_df, model).collect()
    monkeypatch.setattr(language_model, "mounted_path", {}.get)
    assert language_model.score(docs_df, model).collect() == scores_from_mount


def test_outperforms_unigram_baseline_on_held_out_documents(spark, generated):
    held_out_df = perplexity_scores(spark, generated).filter("held_out")
    score, baseline_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0.95 * baseline_score < score < 0
