"""Numerical routines for non-negative matrix factorization (NMF) on batches of sparse vectors.

A model has one unit-norm row per topic. Topic weights and topics are fitted by alternating
coordinate descent (Cichocki and Phan, "Fast local algorithms for large scale nonnegative matrix
and tensor factorizations", 2009).
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VECTOR_SCHEMA = "year int, columns array<int>, values array<double>"
SPLIT_SCHEMA = "year int, topic int, weight double, leads boolean"

_SWEEPS = 10
Batches = Iterator[pa.RecordBatch]


def weigh(batches: Batches, used: np.ndarray, rarity: np.ndarray) -> Batches:
    """Convert ``features`` lists to L2-normalized TF-IDF vectors.

    ``used`` holds the sorted feature indices and ``rarity`` holds their IDF weights.
    """
    for batch in batches:
        features = batch["features"]
        keys = (
            features.value_parent_indices().to_numpy() << 32
            | features.flatten().to_numpy()
        )
        keys, term_counts = np.unique(keys, return_counts=True)
        rows, columns = keys >> 32, np.searchsorted(used, keys.astype(np.int32))
        values = (1 + np.log(term_counts)) * rarity[columns]
        values /= np.sqrt(np.bincount(rows, values**2))[rows]
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        arrays = (
            pa.ListArray.from_arrays(offsets, v)
            for v in (columns.astype(np.int32), values)
        )
        yield pa.record_batch([batch["year"], *arrays], ["year", "columns", "values"])


def sums(batches: Batches, model: np.ndarray, amounts: Callable) -> Batches:
    """Yield one partition's partial sums of ``weights @ vectors`` and ``weights @ weights.T``.

    ``amounts(batch, model)`` computes the weights for each batch.
    """
    num_topics, num_features = model.shape
    stats = np.zeros((num_topics, num_features + num_topics))
    for batch in batches:
        rows, columns, values = _entries(batch)
        weights = amounts(batch, model)
        stats[:, :num_features] += [
            np.bincount(columns, w[rows] * values, num_features) for w in weights
        ]
        stats[:, num_features:] += weights @ weights.T
    flat_indices = np.flatnonzero(stats)
    yield pa.record_batch({"cell": flat_indices, "sum": stats.take(flat_indices)})


def orthonormal_basis(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the row space of ``matrix``, zero-padded to its shape."""
    _, singular_values, basis = np.linalg.svd(matrix, full_matrices=False)
    basis = basis[singular_values > 1e-9 * singular_values.max(initial=0)]
    return np.pad(basis, [(0, len(matrix) - len(basis)), (0, 0)])


def anchor(basis: np.ndarray) -> np.ndarray:
    """Build a model from the span of ``basis`` in which each topic has a unique anchor word."""
    residual = basis
    anchors = np.zeros((len(basis), len(basis)))
    for topic in np.flatnonzero(basis.any(axis=1)):
        # Round so that floating-point summation order cannot break ties between words.
        word = np.linalg.norm(residual, axis=0).round(9).argmax()
        anchors[:, topic], direction = basis[:, word], _normalize_rows(
            residual[None, :, word]
        )
        residual = residual - direction.T @ (direction @ residual)
    return _normalize_rows((np.linalg.pinv(anchors) @ basis).round(9).clip(0))


def update_model(
    model: np.ndarray, targets: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the updated model and the sum of squares explained by the input model.

    ``targets`` and ``gram`` are the :func:`sums` of the topic weights over all vectors.
    """
    explained = 2 * np.vdot(targets, model) - np.vdot(gram, model @ model.T)
    return _normalize_rows(_coordinate_descent(model.copy(), gram, targets)), explained


def split(batches: Batches, model: np.ndarray) -> Batches:
    """Yield each vector's ``weight`` per topic, summing to 1. The topic is null if none matches."""
    for batch in batches:
        weights = mixes(batch, model)
        weights[weights < 1e-9] = 0
        weights = np.vstack([weights, ~weights.any(axis=0)])
        topic, row = np.nonzero(weights)
        yield pa.record_batch(
            {
                "year": batch["year"].take(row),
                "topic": pa.array(topic.astype(np.int32), mask=topic == len(model)),
                "weight": (weights / weights.sum(axis=0))[topic, row],
                "leads": weights.argmax(axis=0)[row] == topic,
            }
        )


def projections(batch: pa.RecordBatch, model: np.ndarray) -> np.ndarray:
    """Return the inner product of each model row with each vector, one column per vector."""
    rows, columns, values = _entries(batch)
    return np.array(
        [np.bincount(rows, topic[columns] * values, len(batch)) for topic in model]
    )


def mixes(batch: pa.RecordBatch, model: np.ndarray) -> np.ndarray:
    """Estimate topic weights by non-negative least squares, one column per vector."""
    return _coordinate_descent(
        np.zeros((len(model), len(batch))), model @ model.T, projections(batch, model)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = batch["columns"].value_parent_indices().to_numpy()
    columns = batch["columns"].flatten().to_numpy().astype(np.int64)
    return rows, columns, batch["values"].flatten().to_numpy()


def _coordinate_descent(
    factor: np.ndarray, gram: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Update ``factor`` towards the non-negative solution of ``gram @ factor = targets``."""
    for row in np.tile(np.flatnonzero(gram.diagonal()), _SWEEPS):
        factor[row] = (
            factor[row] + (targets[row] - gram[row] @ factor) / gram[row, row]
        ).clip(0)
    return factor
