"""Substring deduplication: remove passages seen in an earlier document, using seed-and-extend.

1. Winnowing selects one anchor per window of words based only on the window's content (Schleimer,
   Wilkerson and Aiken, "Winnowing", 2003), so identical windows have identical anchors.
2. Each anchor is joined only to its first occurrence in the corpus rather than to all others, so
   a passage in a million documents produces a million seeds.
3. The page of words around that occurrence is co-located with the seed's document. The seed is
   extended word by word in both directions, and matches that span a window are merged into repeats.
4. A window that differs from the first occurrence may still match a later one. These windows
   at the boundaries of repeats are compared with each other, which makes the result exact.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    greatest,
    lit,
    regexp_extract_all,
    size,
    struct,
)

from grantloom.llm import corpus, seeds
from grantloom.llm.batches import BATCH_BYTES, MB, make_batch_udf, text_batches
from grantloom.llm.words import WORD_PATTERN
from grantloom.operators.joins import broadcast_if_small, skew_join
from grantloom.sources.scratch import materialize, materialize_counted


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, chunk_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Returns all input columns, with ``text`` deduplicated, plus ``n_words`` (the original count),
    ``n_removed`` and ``repeats`` (the maximal removed spans as ``[start, end)`` word indices).
    Existing columns with those names are overwritten. Words are compared without normalization
    and always against the input. A word is removed together with its trailing whitespace; all
    other whitespace is preserved.

    Texts are searched in full, regardless of length. Null texts stay null and, like empty texts,
    have zero words. Among identical texts the lowest id keeps its words, and repeats within a
    single document are preserved. Rows with a null id are dropped, duplicate ids are resolved to
    the maximum text, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    docs = corpus.deduplicate_documents(docs)
    texts = corpus.select_id_and_text(docs)
    temp_col = corpus.unused_column_name(docs)
    with corpus.workspace(docs.sparkSession) as scratch:
        matches = _extend_seeds_in_chunks(
            texts, _find_seeds(texts, window), window, chunk_bytes
        )
        repeats = scratch.keep(_maximal_repeats(matches))
    (num_spans,) = repeats.agg(coalesce(F.sum(size("starts")), lit(0))).first()
    spans = struct("starts", "ends").alias(temp_col)
    repeats = broadcast_if_small(repeats.select("doc_id", spans), num_spans)
    cut_repeats_udf = make_batch_udf(seeds.cut_repeats, seeds.DEDUPLICATED_TEXT_SCHEMA)
    result = cut_repeats_udf("text", col(temp_col)["starts"], col(temp_col)["ends"])
    return corpus.flatten_struct(docs.join(repeats, "doc_id", "left"), result).drop(
        temp_col
    )


def _find_seeds(texts: DataFrame, window: int) -> DataFrame:
    """For anchors shared by multiple documents, pair each later occurrence with the first."""

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (seeds.winnow(batch, window) for batch in text_batches(batches, MB))

    occurrence = struct(
        col("doc_id").alias("source"), col("position").alias("source_position")
    )
    with corpus.workspace(texts.sparkSession) as scratch:
        anchors = materialize(texts.mapInArrow(winnow_batches, seeds.ANCHOR_SCHEMA))
        first_occurrences = (
            anchors.groupBy("anchor")
            .agg(F.min(occurrence).alias("first"), F.max("doc_id").alias("last"))
            .filter(col("first.source") < col("last"))
            .select("anchor", "first.*")
        )
        return scratch.keep(
            skew_join(anchors, first_occurrences, "anchor")
            .filter("doc_id != source OR position != source_position")
            .withColumn(
                "page", floor(col("source_position") / seeds.PAGE_WORDS).cast("int")
            )
            .drop("anchor")
        )


def _extend_seeds_in_chunks(
    texts: DataFrame, seeds_df: DataFrame, window: int, chunk_bytes: int
) -> DataFrame:
    """Cogroup documents, their seeds and the source pages by chunk, then extend the seeds."""
    num_chunks = corpus.compute_num_partitions(
        texts.sparkSession, corpus.measure_corpus_size(texts)[1], chunk_bytes
    )
    chunk_id = corpus.hash_partition_id(num_chunks, "doc_id")
    seeds_df = seeds_df.withColumn("chunk", chunk_id)
    required_pages = seeds_df.select(
        "chunk", col("source").alias("doc_id"), "page"
    ).distinct()
    required_pages, num_required = materialize_counted(required_pages)
    pages_by_doc = required_pages.groupBy("doc_id").agg(
        collect_set("page").alias("pages")
    )
    pages = _split_into_pages(
        texts.join(broadcast_if_small(pages_by_doc, num_required), "doc_id"), window
    )
    pages = materialize(skew_join(required_pages, pages, ["doc_id", "page"]))
    full_text_cols = {
        "chunk": chunk_id,
        "page": lit(seeds.WHOLE_TEXT),
        "first_word": lit(0),
    }

    def extend_chunk_seeds(passages: pa.Table, chunk_seeds: pa.Table) -> pa.Table:
        return seeds.extend_seeds(passages, chunk_seeds, window)

    return materialize(
        texts.withColumns(full_text_cols)
        .unionByName(pages)
        .groupBy("chunk")
        .cogroup(seeds_df.groupBy("chunk"))
        .applyInArrow(extend_chunk_seeds, seeds.MATCH_SCHEMA)
    )


def _split_into_pages(sources: DataFrame, window: int) -> DataFrame:
    """Extract each text's ``pages``, with enough overlap to cover all windows of their anchors."""
    page_start = col("page") * seeds.PAGE_WORDS
    first_word = greatest(page_start - (window - seeds.anchor_length(window)), lit(0))
    words = F.slice(
        "words", first_word + 1, page_start + seeds.PAGE_WORDS + window - first_word
    )
    return (
        sources.withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .withColumn("page", explode("pages"))
        .select(
            "doc_id",
            "page",
            first_word.alias("first_word"),
            concat_ws(" ", words).alias("text"),
        )
    )


def _maximal_repeats(matches: DataFrame) -> DataFrame:
    """Merge confirmed matches with unmatched windows that also occur in an earlier document."""
    unmatched = matches.filter(col("unmatched").isNotNull())
    first_docs = unmatched.groupBy("unmatched").agg(
        F.min("first_doc").alias("first_doc")
    )
    candidates = skew_join(unmatched.drop("first_doc"), first_docs, "unmatched")
    return (
        candidates.filter("first_doc < last_doc")
        .unionByName(matches.filter(col("unmatched").isNull()))
        .groupBy("chunk")
        .applyInArrow(seeds.maximal_repeats, seeds.REPEAT_SCHEMA)
    )
