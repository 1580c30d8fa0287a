"""Full-text search over titles and abstracts, ranked by BM25."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    log1p,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    translate,
    when,
)

from grantloom.functions.text import WORD_CHARACTERS
from grantloom.operators.ranking import top_n_per_group
from grantloom.sources.scratch import materialize

# Standard BM25 parameters: k1 for term frequency saturation, b for document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75
# Rank on scores rounded to this many decimals, so that summation order does not affect ties.
_DECIMALS = 9


def search_patents(
    patents: DataFrame, searches: Sequence[str], n: int = 20
) -> DataFrame:
    """Return the top ``n`` patents per ``search`` with ``rank``, ``score`` and total ``matches``.

    A patent matches if it contains any query term, ignoring ASCII case. Documents are scanned
    once for all queries, and only their lengths and matching terms are passed downstream.
    """
    queries = patents.sparkSession.range(1).select(
        explode(lit(list(dict.fromkeys(searches))).cast("array<string>")).alias(
            "search"
        )
    )
    terms = queries.withColumn("word", explode(array_distinct(_words(col("search")))))
    query_words = [row.word for row in terms.collect()]
    tokens = patents.select(
        "patent_id", _words(concat_ws(" ", "title", "abstract")).alias("all")
    )
    matched_terms = F.filter("all", lambda word: word.isin(query_words)).alias("found")
    docs = materialize(
        tokens.select("patent_id", size("all").alias("length"), matched_terms)
    )
    num_docs, mean_length = docs.agg(count("*"), avg("length")).first()

    hits = docs.withColumn("word", explode(array_distinct("found")))
    doc_freq = count("*")
    idf = hits.groupBy("word").agg(
        log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    )
    term_weights = broadcast(terms.join(idf.toDF("word", "rarity"), "word"))
    term_freq = size(F.filter("found", lambda word: word == col("word")))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length)
    term_score = col("rarity") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    scores = (
        hits.join(term_weights, "word")
        .groupBy("search", "patent_id")
        .agg(F.sum(term_score))
    )
    scores = materialize(scores.toDF("search", "patent_id", "score"))

    top_hits = top_n_per_group(
        scores, ["search"], n, F.round("score", _DECIMALS).desc(), "patent_id"
    )
    match_counts = scores.groupBy("search").agg(count("*").alias("matches"))
    return patents.join(
        broadcast(top_hits.join(match_counts, "search")), "patent_id"
    ).select("search", "rank", "patent_id", "title", "year", "score", "matches")


def _words(text: Column) -> Column:
    ascii_lower = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(length(text) == octet_length(text), lower(text)).otherwise(
        ascii_lower
    )
    return regexp_extract_all(lowered, lit(f"[{WORD_CHARACTERS}]+"), 0)
