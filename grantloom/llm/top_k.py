"""Exact top-k search by inner product, with distributed histogram selection.

Queries are scored against candidates in tiles of bounded size. Scores are recomputed in each pass
and never stored. Each pass builds per-tile score histograms, merges them, and narrows each query's
range to the bin containing its kth score. Once the range is a single value, a final pass keeps the
candidates that score at or above that threshold.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    sqrt,
    transform,
)

from grantloom.llm import corpus
from grantloom.llm.arrays import from_list, ragged_ranges, row_numbers
from grantloom.operators.ranking import sum_preceding
from grantloom.sources.scratch import materialize

_BIN_BITS = 9
_CELLS_PER_BATCH = 1 << 19
# Doubles represent integers exactly up to 2**53, and score differences must fit in 64 bits.
_MAX_EXACT_DOUBLE_INT = 1 << 53
_MAX_SCORE = 1 << 62
_EXCLUDED_SCORE = np.iinfo(np.int64).min


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    exclude_self: bool = True,
    tile: tuple[int, int] = (4096, 16384),
) -> DataFrame:
    """Return the ``k`` highest-scoring candidates for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Each component ``x`` is quantized
    to ``floor(scale * x)``, so scores are exact integers. Ties go to the lower ``vec_id``, and a
    query with fewer than ``k`` candidates returns all of them. ``exclude_self`` skips the
    candidate with the query's own id. ``tile`` is the approximate number of queries and
    candidates that a task holds at a time.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Ids are
    deduplicated, keeping the lexicographically smallest vector. Shorter and empty vectors are
    zero-padded. An empty input returns no rows. Raises ``ValueError`` if scores might not fit in
    62 bits.
    """
    if k < 1:
        raise ValueError("k is at least 1.")
    spark = queries.sparkSession
    with corpus.workspace(spark) as scratch:
        queries, query_count, max_query_norm = _quantize(queries, scale)
        candidates, candidate_count, max_candidate_norm = _quantize(candidates, scale)
        score_bound = ceil(max(max_query_norm, 1) * max(max_candidate_norm, 1) * 1.001)
        if score_bound >= _MAX_SCORE:
            raise ValueError(
                "These scores might not fit 62 bits. Choose a lower scale."
            )
        grid = max(1, ceil(query_count / tile[0])), corpus.compute_num_partitions(
            spark, candidate_count, tile[1]
        )
        tiles = _Tiles(candidates, grid, score_bound, exclude_self)

        # Invariant: the kth score is the ``needed``-th largest score in ``[low, low + 2**bits)``.
        state = queries.withColumns(
            {"low": lit(-score_bound).cast("long"), "needed": lit(k)}
        )
        bits = (2 * score_bound).bit_length()
        while bits:
            shift = max(0, bits - _BIN_BITS)
            state = materialize(
                _narrow(state, tiles.histograms(state, bits, shift), shift)
            )
            bits = shift
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = tiles.finalists(state).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_matches = ranked.filter(col("rank") <= k)
        return scratch.keep(top_matches.select("query_id", "rank", "vec_id", "score"))


def _quantize(df: DataFrame, scale: float) -> tuple[DataFrame, int, float]:
    """Return the valid rows as ``id`` and integer ``vector``, their count, and the maximum norm."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    quantized = materialize(
        df.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(
            transform(F.min(vector), lambda x: floor(x * float(scale))).alias("vector")
        )
    )
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    count, max_norm = quantized.agg(F.count("*"), F.max(norm)).first()
    return quantized, count, max_norm or 0.0


def _narrow(state: DataFrame, histograms: DataFrame, shift: int) -> DataFrame:
    """Narrow each query's range to the bin containing its kth score.

    A query with fewer than k scores uses its lowest non-empty bin.
    """
    query_window = Window.partitionBy("id")
    rank_in_bin = least("needed", "total") - col("above")
    return (
        histograms.groupBy("id", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", sum_preceding("count", query_window.orderBy(desc("bin"))))
        .withColumn("total", F.sum("count").over(query_window))
        .join(state, "id")
        .withColumns(
            {"needed": rank_in_bin, "low": col("low") + shiftleft("bin", shift)}
        )
        .filter(col("needed").between(1, col("count")))
        .select(state.columns)
    )


class _Tiles:
    """Blocked cross join in which each tile pairs a query block with a candidate block."""

    def __init__(
        self, candidates: DataFrame, grid: tuple, score_bound: int, exclude_self: bool
    ):
        self._candidates, self._grid = candidates, grid
        self._scoring = (
            np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64
        ), exclude_self

    def histograms(self, state: DataFrame, bits: int, shift: int) -> DataFrame:
        """Count scores per tile, query and ``bin``, for bins that may contain the kth score."""
        num_bins = 1 << (bits - shift)

        def build_histogram(
            queries: dict, _: np.ndarray, scores: np.ndarray
        ) -> list[np.ndarray]:
            # Add underflow and overflow bins for out-of-range scores.
            low = queries["low"][:, None]
            bin_indices = ((np.maximum(scores, low - 1) - low) >> shift).clip(
                max=num_bins
            )
            bin_indices += 1 + (num_bins + 2) * np.arange(len(scores))[:, None]
            counts = np.bincount(
                bin_indices.ravel(), minlength=len(scores) * (num_bins + 2)
            )
            counts = counts.reshape(-1, num_bins + 2)[:, 1:-1]
            # Prune bins below this tile's kth score: they cannot contain the global kth score.
            count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            rows, bins = np.nonzero(
                (counts > 0) & (count_above < queries["needed"][:, None])
            )
            return [queries["id"][rows], bins, counts[rows, bins]]

        return self._apply(state, build_histogram, ["id", "bin", "count"])

    def finalists(self, state: DataFrame) -> DataFrame:
        """Return all candidates above each query's kth score and up to ``needed`` ties per tile."""

        def filter_scores(
            queries: dict, ids: np.ndarray, scores: np.ndarray
        ) -> list[np.ndarray]:
            kth_score = queries["low"][:, None]
            is_tied = scores == kth_score
            first_ties = is_tied & (
                is_tied.cumsum(axis=1) <= queries["needed"][:, None]
            )
            rows, columns = np.nonzero((scores > kth_score) | first_ties)
            return [queries["id"][rows], ids[columns], scores[rows, columns]]

        return self._apply(state, filter_scores, ["query_id", "vec_id", "score"])

    def _apply(
        self, state: DataFrame, reducer: Callable, output_cols: list[str]
    ) -> DataFrame:
        (num_rows, num_cols), scoring_args = self._grid, self._scoring

        def process_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            results = [
                reducer(*batch) for batch in _score(queries, candidates, *scoring_args)
            ]
            empty = np.empty((len(output_cols), 0), np.int64)
            return pa.table(
                list(np.concatenate([empty, *results], axis=1)), output_cols
            )

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            replica_col: str,
            num_replicas: int,
        ) -> GroupedData:
            df = df.withColumn(block_col, corpus.hash_partition_id(num_blocks, "id"))
            replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
            return df.withColumn(replica_col, replica_id).groupBy("row", "column")

        return (
            group_by_tile(state, "row", num_rows, "column", num_cols)
            .cogroup(
                group_by_tile(self._candidates, "column", num_cols, "row", num_rows)
            )
            .applyInArrow(
                process_tile, ", ".join(f"{name} long" for name in output_cols)
            )
        )


def _score(
    queries: pa.Table, candidates: pa.Table, dtype: type, exclude_self: bool
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield the query columns, ascending candidate ids and score matrix for each query batch."""
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("id")
    left = _to_matrix(queries, dtype)
    right = _to_matrix(candidates, dtype)
    dim = min(left.shape[1], right.shape[1])
    candidate_ids = candidates["id"].to_numpy()
    batch_size = max(1, _CELLS_PER_BATCH // max(len(candidate_ids), 1 << _BIN_BITS))
    for i in range(0, len(left), batch_size):
        batch = {
            name: queries[name][i : i + batch_size].to_numpy()
            for name in ("id", "low", "needed")
        }
        scores = (left[i : i + batch_size, :dim] @ right[:, :dim].T).astype(np.int64)
        if exclude_self:
            scores[batch["id"][:, None] == candidate_ids] = _EXCLUDED_SCORE
        yield batch, candidate_ids, scores


def _to_matrix(table: pa.Table, dtype: type) -> np.ndarray:
    values, offsets = from_list(table["vector"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(table), lengths.max()), dtype)
    matrix[row_numbers(offsets), ragged_ranges(0, lengths)[0]] = values
    return matrix
