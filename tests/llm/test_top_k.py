"""Tests for exact top-k search against a brute-force reference implementation."""

import math
import random

import pytest

from grantloom.llm.top_k import top_k
from tests.llm.samples import table, with_conflicting_columns
from tests.support import assert_same_rows

COLUMNS = "vec_id long, embedding array<double>"


def brute_force(queries, candidates, k, exclude_self=True):
    def quantize_valid_vectors(rows):
        non_null = [(i, v) for i, v in rows if None not in (i, v) and None not in v]
        finite = [(i, v) for i, v in non_null if all(map(math.isfinite, v))]
        return {
            i: [math.floor(256 * x) for x in v] for i, v in sorted(finite, reverse=True)
        }

    for query_id, query_vector in quantize_valid_vectors(queries).items():
        scored = [
            (-sum(x * y for x, y in zip(query_vector, candidate_vector)), vec_id)
            for vec_id, candidate_vector in quantize_valid_vectors(candidates).items()
            if not (exclude_self and vec_id == query_id)
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def search(spark, queries, candidates, k, **options):
    input_dfs = (
        with_conflicting_columns(table(spark, rows, COLUMNS))
        for rows in (queries, candidates)
    )
    return top_k(*input_dfs, k, **options)


def test_handles_ties_and_edge_case_vectors_across_tiles(spark):
    rng = random.Random(0)
    rows = [(n, [rng.uniform(-1, 1) for _ in range(4)]) for n in range(200)]
    rows += [(n, [0.9] * 4) for n in range(200, 300)]
    rows += [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [1.0]),
    ]
    rows += [(304, []), (305, [0.0] * 4), (306, [2.0]), (307, [0.5] * 300)]
    rows += [(308, [1.0]), (308, [1.0]), (308, [-1.0])]
    queries = rows[::9] + rows[300:]
    result = search(spark, queries, rows, 5, tile=(16, 32))
    assert_same_rows(result, brute_force(queries, rows, 5))


def test_returns_exact_scores_beyond_double_precision_with_fewer_than_k_candidates(
    spark,
):
    rows = [(n, [2.0**21, n / 256]) for n in range(1, 4)]
    result = search(spark, rows, rows, 5, exclude_self=False)
    assert_same_rows(result, brute_force(rows, rows, 5, exclude_self=False))


@pytest.mark.parametrize("rows", [[], [(1, [0.01])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search(spark, rows, rows, 5).collect() == []


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="62 bits"):
        search(spark, [(1, [1e30])], [(2, [1e30])], 1)
