"""Bayesian language identification that combines a page's text with its metadata.

    posterior ∝ P(language | host) · P(declared language | language) · P(text | language)

The text likelihood comes from byte trigrams. The other two factors are estimated from the input
rows by summing their text-only probabilities as soft votes. Unreliable tags therefore get little
weight, and short pages lean on the host prior. That prior is smoothed hierarchically: hosts
towards their parent domains, domains towards the top-level domain, and that towards the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from grantloom.llm import corpus
from grantloom.llm.arrays import Ragged, from_binary, row_sums, to_list, to_struct
from grantloom.llm.batches import MB, text_batches, make_text_udf
from grantloom.llm.words import lower_ascii
from grantloom.operators.joins import broadcast_if_small, skew_join
from grantloom.sources.scratch import materialize

# The label for text that no known language fits better than a uniform trigram distribution.
UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs that boost a language's prior, even before any of their pages are observed.
LANGUAGE_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 18
_PSEUDOCOUNT = 0.01
_SLICE_ROWS = 50
# Trigrams overlap and repeat, so the effective sample size is a third of them, up to this cap.
_INDEPENDENT_TRIGRAMS = 30
# Prior strength in pages, for each smoothing level and for the assumed tag accuracy below.
_PRIOR_PAGES = 5.0
_TAG_RELIABILITY = 0.9
# The domain levels above a host, mapped to the number of trailing hostname labels they keep.
_LEVELS = {"suffix": 1, "domain": 2, "subdomain": 3}
# Matches boilerplate elements and comments, then any other tag, then character references.
_MARKUP_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,9};"
_DECLARED_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed byte trigrams, taking one megabyte per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return whether each text has letters, and its normalized likelihood per language."""
        buckets, offsets = _trigrams(texts)
        counts = np.diff(offsets)
        log_likelihoods = np.column_stack(
            [row_sums(row[buckets], offsets) for row in self.log_probabilities]
        )
        log_likelihoods *= np.minimum(1 / 3, _INDEPENDENT_TRIGRAMS / counts.clip(1))[
            :, None
        ]
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        row_offsets = np.arange(len(offsets)) * len(self.languages)
        return to_struct(
            has_letters=counts > 0, by_text=to_list(likelihoods.ravel(), row_offsets)
        )


def train_text_model(labelled_docs: DataFrame, per_language: int = 5000) -> TextModel:
    """Train a trigram model on the full texts of at most ``per_language`` rows per ``lang``.

    Rows are sampled by text hash and deduplicated. Rows without a label or text are skipped. If
    no rows remain, the model contains only ``und``.
    """
    spark = labelled_docs.sparkSession
    corpus.limit_batch_bytes(spark)
    training_df = labelled_docs.select("lang", "text").filter(
        ~col("lang").isin("", UNDETERMINED)
    )
    label_counts = sorted(
        training_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"A text model has at most {MAX_LANGUAGES} languages.")
    languages = [*(lang for lang, _ in label_counts), UNDETERMINED]
    label_count = lit([count for _, count in label_counts]).cast("array<long>")[
        col("language")
    ]
    sample_key = corpus.hash_partition_id(1 << 30, "text") / (1 << 30)
    # Split each language's quota into slices to spread its trigram counting across tasks.
    num_slices = max(1, per_language // _SLICE_ROWS)
    slice_window = Window.partitionBy(
        "language", corpus.hash_partition_id(num_slices, "text")
    ).orderBy(sample_key, "text")
    sample = (
        training_df.select(array_position(lit(languages), col("lang")) - 1, "text")
        .toDF("language", "text")
        .filter(sample_key * label_count < per_language)
        .distinct()
        .withColumn("drawn", row_number().over(slice_window))
        .filter(col("drawn") <= per_language // num_slices)
    )
    trigram_counts = (
        sample.mapInArrow(_count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    cells, totals = (column.to_numpy() for column in trigram_counts.toArrow().columns)
    counts = np.full((len(languages), 1 << _BUCKET_BITS), _PSEUDOCOUNT, np.float32)
    counts.flat[cells] += totals
    return TextModel(
        tuple(languages), np.log(counts / counts.sum(axis=1, keepdims=True))
    )


def page_text(html: Column | str) -> Column:
    """Extract a page's text, stripping markup, scripts, navigation and footers."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Extract the ``html`` element's language code without its region, or null if absent."""
    return nullif(lower(regexp_extract(html, _DECLARED_LANGUAGE_PATTERN, 1)), lit(""))


def identify_languages(
    df: DataFrame, model: TextModel, min_confidence: float = 0.5
) -> DataFrame:
    """Classify rows of ``id`` (any type), ``text``, ``url`` and ``declared`` (a language code).

    Returns one row per input row: ``id``, ``language``, its posterior ``confidence``,
    ``text_language`` (the text-only prediction), ``declared``, ``host`` and ``accepted``. A row
    is accepted if its text has letters and a known language reaches ``min_confidence``. A ``url``
    may be a bare host or a source name.

    Texts are never truncated. A null or empty text is classified from the other evidence and
    rejected. A null tag is ignored, an unknown tag is treated as ``und``, and rows without a URL
    share the host ``''``. Ties go to the first language in the model. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    spark = df.sparkSession
    corpus.limit_batch_bytes(spark)
    likelihood_udf = make_text_udf(
        lambda: model.weigh, "has_letters boolean, by_text array<double>", MB
    )
    host = coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    declared = col("declared")
    tag = when(declared.isin(*model.languages), declared).when(
        declared != "", UNDETERMINED
    )
    votes = transform("by_text", lambda prob: prob * col("has_letters").cast("int"))

    def argmax_language(weights_col: str) -> Column:
        return lit(list(model.languages))[
            array_position(weights_col, array_max(weights_col)) - 1
        ]

    with corpus.workspace(spark) as scratch:
        evidence = materialize(
            df.select(
                "id",
                declared,
                host.alias("host"),
                likelihood_udf("text").alias("weighed"),
            )
            .select("id", "declared", "host", tag.alias("tag"), "weighed.*")
            .withColumn("votes", votes)
        )
        prior = _smooth(col("host_votes"), col("votes"), col("prior"))
        tag_likelihood = coalesce(
            "by_tag", array_repeat(lit(1.0), len(model.languages))
        )
        is_identified = col("has_letters") & (col("language") != UNDETERMINED)
        text_language = when(col("has_letters"), argmax_language("by_text")).otherwise(
            UNDETERMINED
        )
        return scratch.keep(
            skew_join(evidence, _host_priors(evidence, model.languages), "host")
            .join(broadcast(_tag_likelihoods(evidence, model.languages)), "tag", "left")
            .withColumn(
                "weights",
                _elementwise_product(
                    _elementwise_product(prior, tag_likelihood), col("by_text")
                ),
            )
            .withColumns(
                {"language": argmax_language("weights"), "text_language": text_language}
            )
            .withColumn("confidence", array_max("weights") / _array_sum(col("weights")))
            .withColumn(
                "accepted", is_identified & (col("confidence") >= min_confidence)
            )
            .select(
                "id",
                "language",
                "confidence",
                "text_language",
                "declared",
                "host",
                "accepted",
            )
        )


def filter_identified_documents(
    docs: DataFrame, model: TextModel, min_confidence: float = 0.5
) -> DataFrame:
    """Keep documents accepted by :func:`identify_languages`, setting ``lang`` to the prediction.

    All other columns are preserved. Rows with a null id are dropped, and duplicate ids keep the
    greatest text.
    """
    docs = corpus.deduplicate_documents(docs)
    labelled_docs = docs.withColumn("doc_id", struct("doc_id", "lang"))
    predictions = identify_languages(
        document_evidence(labelled_docs), model, min_confidence
    )
    temp_col = corpus.unused_column_name(docs)
    # Most documents are unchanged, so the rejected or relabelled ones can often be broadcast.
    changes = predictions.filter("NOT (accepted AND language <=> id.lang)").select(
        "id.doc_id", struct("accepted", "language").alias(temp_col)
    )
    return (
        docs.join(broadcast_if_small(changes, changes.count()), "doc_id", "left")
        .filter(coalesce(col(temp_col)["accepted"], lit(True)))
        .withColumn("lang", coalesce(col(temp_col)["language"], "lang"))
        .drop(temp_col)
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Convert plain documents to :func:`identify_languages` input, with ``source`` as the host."""
    null_declared = lit(None).cast("string").alias("declared")
    return docs.select(
        col("doc_id").alias("id"), "text", col("source").alias("url"), null_declared
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to :func:`identify_languages` input."""
    return pages.select(
        col("page_id").alias("id"),
        page_text("html").alias("text"),
        "url",
        declared_language("html").alias("declared"),
    )


def _host_priors(evidence: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Compute each host's ``host_votes``, and its ``prior`` from the rest of the corpus."""
    levels = {
        name: substring_index("host", ".", -num_labels)
        for name, num_labels in _LEVELS.items()
    }
    vote_sum = _sum_votes(len(languages))
    hosts = materialize(
        evidence.groupBy("host").agg(vote_sum.alias("votes")).withColumns(levels)
    )
    corpus_votes = lit([votes or 0.0 for votes in hosts.agg(vote_sum).first()[0]])
    uniform = array_repeat(lit(1 / len(languages)), len(languages))
    suffix_pseudocounts = array(
        *(
            _PRIOR_PAGES
            * col("suffix").isin(*LANGUAGE_SUFFIXES.get(language, ())).cast("int")
            for language in languages
        )
    )
    zeros = array_repeat(lit(0.0), len(languages))
    prior = _smooth(
        suffix_pseudocounts, zeros, _smooth(corpus_votes, col("votes"), uniform)
    )
    parent = "suffix"
    nodes = hosts.groupBy("suffix").agg(vote_sum.alias("votes"))
    nodes = nodes.withColumn("prior", prior)
    for level in [*list(_LEVELS)[1:], "host"]:
        children = hosts.groupBy(parent, level).agg(vote_sum.alias("own"))
        prior = _smooth(col("votes"), col("own"), col("prior"))
        nodes = skew_join(children, nodes, parent).select(
            level, "own", prior.alias("prior")
        )
        parent = level
        nodes = nodes.withColumnRenamed("own", "votes")
    return nodes.withColumnRenamed("votes", "host_votes")


def _tag_likelihoods(evidence: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Estimate P(tag | language) from the tagged pages, with one row per ``tag``."""
    num_languages = len(languages)
    tag_counts = _PRIOR_PAGES * (
        _TAG_RELIABILITY * np.eye(num_languages)
        + (1 - _TAG_RELIABILITY) / num_languages
    )
    for tag, votes in (
        evidence.dropna(subset="tag")
        .groupBy("tag")
        .agg(_sum_votes(num_languages))
        .collect()
    ):
        tag_counts[languages.index(tag)] += votes
    table = pa.table(
        {"tag": languages, "by_tag": (tag_counts / tag_counts.sum(axis=0)).tolist()}
    )
    return evidence.sparkSession.createDataFrame(table)


def _smooth(group_votes: Column, member_votes: Column, prior: Column) -> Column:
    """Smooth a group's distribution towards a prior, leaving out the member's own votes."""
    other_votes = zip_with(
        group_votes, member_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    weights = zip_with(
        other_votes, prior, lambda count, prob: count + _PRIOR_PAGES * prob
    )
    return _elementwise_product(
        weights,
        array_repeat(1 / (_array_sum(other_votes) + _PRIOR_PAGES), size(group_votes)),
    )


def _sum_votes(num_languages: int) -> Column:
    return array(*(F.sum(col("votes")[index]) for index in range(num_languages)))


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _trigrams(texts: pa.Array) -> Ragged:
    """Hash the trigram centred on each letter byte to a bucket. Non-letter ASCII is a separator."""
    data, offsets = from_binary(texts)
    data = lower_ascii(data)
    letters = data * ((data - np.uint8(ord("a")) < 26) | (data >= 0x80))
    padded = np.insert(letters, offsets, 0).astype(np.uint32)
    positions = np.flatnonzero(padded[1:-1] != 0)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[positions]
    # Fibonacci hashing: the multiplier is a prime near 2**32 divided by the golden ratio.
    buckets = (trigrams * 0x9E3779B1 >> (32 - _BUCKET_BITS)).astype(np.int64)
    return buckets, np.searchsorted(positions, offsets + np.arange(len(offsets)))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, 2 * MB):
        buckets, offsets = _trigrams(batch["text"])
        cells = (
            np.repeat(batch["language"].to_numpy() << _BUCKET_BITS, np.diff(offsets))
            | buckets
        )
        yield pa.record_batch(
            pa.array(cells).value_counts().flatten(), ["cell", "count"]
        )
