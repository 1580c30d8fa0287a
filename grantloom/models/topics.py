"""Unsupervised topic modelling of titles and abstracts, independent of the CPC classes.

Each patent is a TF-IDF vector of hashed words. Non-negative matrix factorization (NMF) approximates
these vectors as mixtures of a few topics. Every pass scans all patents, and only model-sized
aggregates are collected to the driver.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    get,
    lit,
    pmod,
    struct,
    transform,
)

from grantloom.functions.numbers import percent
from grantloom.models import factorization
from grantloom.models.words import ensure_min_partitions, tokenize_patents
from grantloom.operators.ranking import total
from grantloom.sources.scratch import Scratch, materialize, materialize_counted

# Feature hashing bounds the model size without dropping any words from the vocabulary.
NUM_FEATURES = 1 << 18
_POWER_ITERATIONS = 5


def topic_trends(
    patents: DataFrame,
    topics: int = 12,
    num_terms: int = 8,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Return ``top_terms``, ``patents`` and ``share_pct`` for each ``topic`` and ``year``.

    ``share_pct`` is the topic's mean weight across the year's patents, so it sums to 100 per year.
    ``patents`` counts each patent under its dominant topic, so it sums to the total patent count.
    Patents without a year are grouped under a null year. Those with no words, or none in common
    with any topic, are grouped under a null topic. Training stops when a pass improves the fit by
    less than the relative ``tolerance``.
    """
    texts = tokenize_patents(
        ensure_min_partitions(patents.select("year", "title", "abstract"))
    )
    with Scratch(patents.sparkSession) as scratch:
        texts, patent_count = materialize_counted(texts)
        features = materialize(_describe_features(texts))
        used, doc_freq = map(
            np.asarray, features.drop("word").toArrow().sort_by("feature").columns
        )
        idf = np.log((patent_count + 1) / np.minimum(doc_freq, patent_count))
        hashed = texts.select(
            "year", transform("words", _feature_index).alias("features")
        )
        compute_tfidf = partial(factorization.weigh, used=used, rarity=idf)
        vectors = materialize(
            hashed.mapInArrow(compute_tfidf, factorization.VECTOR_SCHEMA)
        )

        random_basis = np.random.default_rng(seed).normal(size=(topics, len(used)))
        model = _fit(vectors, _initialize_model(vectors, random_basis), tolerance)
        topic_labels = lit(_label_topics(features, used, model, num_terms))
        assign_topics = partial(factorization.split, model=model)
        yearly = (
            vectors.mapInArrow(assign_topics, factorization.SPLIT_SCHEMA)
            .groupBy("topic", "year")
            .agg(count_if("leads").alias("patents"), F.sum("weight").alias("weight"))
            .withColumn("top_terms", get(topic_labels, col("topic")))
            .withColumn("share_pct", percent("weight", total("weight", "year")))
        )
        return scratch.keep(
            yearly.select("topic", "top_terms", "year", "patents", "share_pct")
        )


def _feature_index(word: Column) -> Column:
    return pmod(F.hash(word), NUM_FEATURES)


def _describe_features(texts: DataFrame) -> DataFrame:
    """Return each feature's summed document frequency (``holders``) and most frequent ``word``."""
    return (
        texts.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
        .groupBy(_feature_index(col("word")).alias("feature"))
        .agg(F.sum("count"), F.max(struct("count", "word"))["word"])
        .toDF("feature", "holders", "word")
    )


def _compute_sufficient_stats(
    vectors: DataFrame, model: np.ndarray, amounts: Callable
) -> list[np.ndarray]:
    """Aggregate both matrices from :func:`grantloom.models.factorization.sums` over all vectors."""
    sum_partition = partial(factorization.sums, model=model, amounts=amounts)
    totals = (
        vectors.mapInArrow(sum_partition, "cell long, sum double")
        .groupBy("cell")
        .sum("sum")
    )
    num_topics, num_features = model.shape
    stats = np.zeros((num_topics, num_features + num_topics))
    stats.put(*map(np.asarray, totals.toArrow().columns))
    return np.hsplit(stats, [num_features])


def _initialize_model(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Initialize topics from the leading singular vectors, estimated by power iteration.

    With random initialization, several topics would converge on the dominant theme.
    """
    for _ in range(_POWER_ITERATIONS):
        basis = factorization.orthonormal_basis(
            _compute_sufficient_stats(vectors, basis, factorization.projections)[0]
        )
    return factorization.anchor(basis)


def _fit(vectors: DataFrame, model: np.ndarray, tolerance: float) -> np.ndarray:
    """Update the topics until the explained sum of squares converges."""
    best_explained = 0.0
    while True:
        stats = _compute_sufficient_stats(vectors, model, factorization.mixes)
        updated_model, explained = factorization.update_model(model, *stats)
        if explained <= best_explained * (1 + tolerance):
            return model
        model, best_explained = updated_model, explained


def _label_topics(
    features: DataFrame, used: np.ndarray, model: np.ndarray, num_terms: int
) -> list[str]:
    """Label each topic with the words for its highest-weighted features."""
    top_features = [
        used[row > 0][np.argsort(-row[row > 0])[:num_terms]].tolist() for row in model
    ]
    lookup_df = features.filter(col("feature").isin(sum(top_features, [])))
    word_by_feature = dict(lookup_df.select("feature", "word").collect())
    return [
        ", ".join(word_by_feature[feature] for feature in row) for row in top_features
    ]
