"""An interpolated modified Kneser-Ney word model, for filtering a corpus by perplexity.

Follows Chen and Goodman, "An empirical study of smoothing techniques for language modeling"
(1998), without pruning. A text is tokenized into words, with ASCII letters lowercased, followed
by one end token. Contexts are padded with start tokens.

Spark counts one order at a time, starting with the highest. For each n-gram a table stores

- ``count``: its number of occurrences,
- ``adjusted``: the number of distinct preceding tokens, or the raw count at the highest order,
- ``total``: the sum of ``adjusted`` over the (n+1)-grams that have it as their context, and
- ``freed``: the sum of their discounts, which is the backoff mass for the next lower order.

The last three are sums over distinct (n+1)-grams. Each occurrence is weighted by the reciprocal
of the (n+1)-gram's count in the completed higher-order table. Every order is thus a sum by hash
that supports map-side aggregation, and no task collects all continuations of a frequent word.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from grantloom.llm import corpus, hash_arrays
from grantloom.llm.arrays import (
    ArrowColumn,
    hash_pairs,
    row_sums,
    run_offsets,
    to_struct,
)
from grantloom.llm.batches import MB, text_batches, make_text_udf
from grantloom.llm.messages import MESSAGE_SCHEMA, decode_messages, encode_messages
from grantloom.llm.task_files import mounted_path, write_file
from grantloom.llm.words import hash_words
from grantloom.sources import files
from grantloom.sources.scratch import output_folder

# Discounts for adjusted counts 0, 1, 2 and 3+, used when a corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Additive smoothing constant for the unigram baseline.
BASE_PSEUDOCOUNT = 0.1

_START, _END = 1, 2
_FIELDS = [("count", "<u4"), ("adjusted", "<f4"), ("total", "<f4"), ("freed", "<f4")]
_SUMS = ["tokens", "adjusted", "distinct", "n1", "n2", "n3", "n4"]
_SCORES = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class Level:
    """Metadata for the stored n-grams of one order: subfolder, discounts and aggregate counts."""

    name: str
    discounts: list[float]
    tokens: int
    distinct: int
    total: int
    freed: float


@dataclass(frozen=True)
class KneserNeyModel:
    """A saved model. ``levels`` is sorted by ascending n-gram order."""

    folder: str
    shards: int
    levels: tuple[Level, ...] = ()

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.levels[0].tokens


def train(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 6 * MB,
) -> KneserNeyModel:
    """Count all n-grams of every ``text`` and save the model to a new folder.

    Each order gets one file per ``shard_bytes`` of text. Null is treated as an empty text, which
    has only an end token. Duplicate rows are each counted, and other columns are ignored. Empty
    input produces a model that contains only the unknown token, with probability 1.
    """
    if order < 1:
        raise ValueError("The order of a model is at least 1.")
    spark = docs.sparkSession
    corpus.limit_batch_bytes(spark)
    folder = files.create_empty_folder(spark, output_folder(spark, folder))
    model = KneserNeyModel(
        folder,
        corpus.compute_num_partitions(
            spark, corpus.measure_corpus_size(docs)[1], shard_bytes
        ),
    )
    with corpus.workspace(spark):
        for length in range(order, 0, -1):
            level = _count_level(docs.select("text"), model, length)
            model = replace(model, levels=(level, *model.levels))
    metadata = {
        "shards": model.shards,
        "levels": [asdict(level) for level in model.levels],
    }
    files.create_text(spark, f"{folder}/model.json", json.dumps(metadata))
    return model


def load(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a model that :func:`train` saved to ``folder``."""
    files.require_paths(spark, f"{folder}/model.json")
    metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
    levels = tuple(Level(**level) for level in metadata["levels"])
    return KneserNeyModel(files.qualify_path(spark, folder), metadata["shards"], levels)


def score(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Score each ``text`` without truncation or a shuffle.

    Adds ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (the log10 probability),
    ``perplexity`` and, for comparison, ``base_score`` under an additively smoothed unigram model.
    Existing columns with those names are replaced, and all others are preserved. Null is treated
    as an empty text, which has one token. Returns one row per input row, so duplicates are
    preserved and empty input returns no rows.
    """
    corpus.limit_batch_bytes(docs.sparkSession)
    _distribute_model(docs.sparkSession, model)
    score_udf = make_text_udf(lambda: _MappedModel(model).score, _SCORES, 2 * MB)
    return corpus.flatten_struct(docs, score_udf("text"))


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate discounts for counts 0, 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    if min(n1, n2, n3, n4) > 0:
        ratio = n1 / (n1 + 2 * n2)
        discounts = [
            1 - 2 * ratio * n2 / n1,
            2 - 3 * ratio * n3 / n2,
            3 - 4 * ratio * n4 / n3,
        ]
        if min(discounts) > 0:
            return [0.0, *discounts]
    return list(FALLBACK_DISCOUNTS)


def _count_level(texts: DataFrame, partial_model: KneserNeyModel, length: int) -> Level:
    """Count and write the n-grams of one order, given the completed higher orders."""
    spark = texts.sparkSession
    name = f"order{length}-{uuid4().hex}"
    folder = files.create_empty_folder(spark, f"{partial_model.folder}/{name}")
    record_dtype = np.dtype(_FIELDS if partial_model.levels else _FIELDS[:1])
    _distribute_model(spark, partial_model)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped_model = _MappedModel(partial_model)
        for batch in text_batches(batches):
            hashes, sums = _sum_by_key(
                *mapped_model.contributions(batch["text"], length)
            )
            yield encode_messages(
                hashes, np.rec.fromarrays(sums, record_dtype), partial_model.shards
            )

    def write_shard(shard: pa.Table, messages: pa.Table) -> pa.Table:
        keys, records, _ = decode_messages(messages, record_dtype)
        keys, sums = _sum_by_key(keys, [records[field] for field in record_dtype.names])
        # Fractional weights sum to integer counts. Discounts keep the records' float32 precision.
        sums = [
            *map(np.rint, sums[:3]),
            *(mass.astype(np.float32) for mass in sums[3:]),
        ]
        write_file(
            f"{folder}/shard-{shard['shard'][0].as_py()}",
            hash_arrays.serialize_shard(keys, sums),
        )
        adjusted = sums[1 if partial_model.levels else 0].astype(np.int64)
        count_of_counts = np.bincount(adjusted.clip(max=5), minlength=6)
        totals = [
            sums[0].sum(),
            adjusted.sum(),
            count_of_counts[1:].sum(),
            *count_of_counts[1:5],
        ]
        return pa.table([[int(total)] for total in totals], _SUMS)

    shards = spark.range(partial_model.shards).select(
        col("id").cast("int").alias("shard")
    )
    shard_stats = (
        shards.groupBy("shard")
        .cogroup(texts.mapInArrow(count_ngrams, MESSAGE_SCHEMA).groupBy("shard"))
        .applyInArrow(write_shard, ", ".join(f"{column} long" for column in _SUMS))
    )
    return _describe(
        name,
        shard_stats.agg(*(F.sum(column).alias(column) for column in _SUMS)).first(),
    )


def _describe(name: str, stats: Row) -> Level:
    discounts = estimate_discounts(stats.n1, stats.n2, stats.n3, stats.n4)
    backoff_mass = np.dot(
        discounts[1:], [stats.n1, stats.n2, stats.distinct - stats.n1 - stats.n2]
    )
    return Level(
        name,
        discounts,
        stats.tokens,
        stats.distinct,
        stats.adjusted,
        float(backoff_mass),
    )


def _distribute_model(spark: SparkSession, model: KneserNeyModel) -> None:
    """Copy the model files to each executor, unless they can be memory-mapped from a mount."""
    if not mounted_path(model.folder):
        for level in model.levels:
            uri = quote(f"{model.folder}/{level.name}", safe=":/@")
            spark.sparkContext.addFile(uri, recursive=True)


def _sum_by_key(
    keys: np.ndarray, columns: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_offsets(keys)[:-1]
    return keys[starts], [
        np.add.reduceat(column[order], starts, dtype=float) for column in columns
    ]


def _hash_ngrams(texts: ArrowColumn, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash of the n-gram ending at each token for each order, and the text offsets.

    The first position of each text is its start token, which is a context but is never predicted.
    """
    words, offsets = hash_words(texts, lower=True)
    boundary_tokens = np.tile([_START, _END], len(offsets) - 1)
    tokens = np.insert(words, np.repeat(offsets, 2)[1:-1], boundary_tokens)
    offsets = offsets + 2 * np.arange(len(offsets))
    ngrams, hashes = [], np.zeros_like(tokens)
    for _ in range(order):
        context_hashes = np.roll(hashes, 1)
        context_hashes[offsets[:-1]] = 0
        ngrams.append(hashes := hash_pairs(context_hashes, tokens))
    return ngrams, offsets


class _MappedModel:
    """An executor-side, memory-mapped view of a model's levels."""

    def __init__(self, model: KneserNeyModel):
        self._levels = model.levels
        root = mounted_path(model.folder) or SparkFiles.getRootDirectory()
        widths = [len(_FIELDS)] * (len(model.levels) - 1) + [1]
        self._tables = [
            hash_arrays.MappedTable(f"{root}/{level.name}/shard", model.shards, width)
            for level, width in zip(model.levels, widths)
        ]

    def contributions(
        self, texts: ArrowColumn, length: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the hash and per-field increments of each n-gram of the next lower order."""
        ngrams, offsets = _hash_ngrams(texts, length + bool(self._levels))
        occurrences = np.ones(offsets[-1], np.float32)
        occurrences[offsets[:-1]] = 0
        if not self._levels:
            return ngrams[-1], [occurrences]
        higher_order_rows = self._tables[0].find(ngrams[-1])
        adjusted, discounts = _adjusted_counts_and_discounts(
            higher_order_rows, self._levels[0]
        )
        weights = occurrences / higher_order_rows[:, 0].clip(1)
        context_increments = [
            np.roll(weights * values, -1) for values in (adjusted, discounts)
        ]
        return ngrams[-2], [occurrences, weights, *context_increments]

    def score(self, texts: pa.Array) -> pa.Array:
        """Compute the columns that :func:`score` adds."""
        ngrams, offsets = _hash_ngrams(texts, len(self._levels))
        rows_by_level = [
            table.find(hashes) for table, hashes in zip(self._tables, ngrams)
        ]
        unigrams = self._levels[0]
        vocab_size = unigrams.distinct + 1
        probability = np.full(offsets[-1], 1 / vocab_size)
        context = unigrams.total, unigrams.freed
        for level, rows in zip(self._levels, rows_by_level):
            (total, backoff_mass), (adjusted, discounts) = (
                context,
                _adjusted_counts_and_discounts(rows, level),
            )
            interpolated = adjusted - discounts + backoff_mass * probability
            np.divide(interpolated, total, out=probability, where=total > 0)
            context = np.roll(rows[:, 2:], 1, axis=0).T

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            values[offsets[:-1]] = 0
            return row_sums(values, offsets)

        counts = rows_by_level[0][:, 0]
        n_tokens = np.diff(offsets) - 1
        baseline = (counts + BASE_PSEUDOCOUNT) / (
            unigrams.tokens + BASE_PSEUDOCOUNT * vocab_size
        )
        scores = sum_per_text(np.log10(probability))
        return to_struct(
            n_tokens=n_tokens,
            n_known=sum_per_text(counts > 0).astype(np.int64),
            base_score=sum_per_text(np.log10(baseline)),
            score=scores,
            perplexity=10 ** (-scores / n_tokens),
        )


def _adjusted_counts_and_discounts(
    rows: np.ndarray, level: Level
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's adjusted count and discount. The highest order stores only raw counts."""
    adjusted = rows[:, min(1, rows.shape[1] - 1)]
    return adjusted, np.take(level.discounts, adjusted.clip(max=3).astype(np.int64))
