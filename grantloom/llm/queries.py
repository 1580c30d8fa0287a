"""Queries that run each corpus operator on a full table, replacing large values with digests.

The results are small enough to compare across runs, clusters and versions. Where a query can be
expressed in plain SQL, the equivalent statement is defined next to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
    struct,
)

from grantloom.llm import bpe, language_id, language_model
from grantloom.llm.jaccard import similarity_classes
from grantloom.llm.packing import pack_documents
from grantloom.llm.substrings import remove_repeated_substrings
from grantloom.llm.token_shards import write_token_shards
from grantloom.llm.tokens import vocabulary_file
from grantloom.llm.top_k import top_k
from grantloom.llm.words import WORD_PATTERN

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 1

NEAREST_EMBEDDINGS_SQL = """
    WITH usable AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM usable q JOIN usable c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, excluding itself."""
    embeddings = spark.read.parquet(f"{location}/embeddings.parquet")
    return top_k(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5, scale=256)


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.9 Jaccard similarity of three-word shingles."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return similarity_classes(docs, words=3, threshold=0.9)


def perplexity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus with 10% held out."""
    docs = _read_repartitioned(spark, location, "documents").select(
        "doc_id",
        "text",
        (crc32(col("doc_id").cast("string")) % 10 == 0).alias("held_out"),
    )
    model = language_model.train(docs.filter("NOT held_out"), order=3)
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(
    spark: SparkSession, location: str, vocabularies: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    docs = _read_repartitioned(spark, location, "documents")
    pieces = pack_documents(
        docs, vocabulary_file(WORD_VOCABULARY, vocabularies), END_ID, 2048
    )
    return pieces.select(
        "doc_id", "start", "length", _checksum(), "doc_tokens", "sequence_id", "offset"
    )


REPEATED_PASSAGES_SQL = f"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT *, count(*) OVER ahead = 50 AS whole, md5(string_agg(word, ' ') OVER ahead) AS digest
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        )
    ), judged AS (
        SELECT *, whole AND min(doc_id) OVER (PARTITION BY digest) < doc_id AS seen FROM windows
    ), covered AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), ''))
               AS kept_sha256
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and digests."""
    deduplicated = remove_repeated_substrings(
        spark.read.parquet(f"{location}/documents.parquet"), window=50
    )
    normalized_text = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, location: str, vocabularies: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE and return token counts and digests."""
    vocabulary = bpe.Vocabulary.from_file(
        vocabulary_file(BYTE_VOCABULARY, vocabularies)
    )
    encoded = bpe.encode(_read_repartitioned(spark, location, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def corpus_languages(spark: SparkSession, location: str) -> DataFrame:
    """Identify the language of each web page and document with a model trained on document labels.

    Each row has either a ``page_id`` or a ``doc_id``.
    """
    docs = _read_repartitioned(spark, location, "documents")
    doc_evidence = language_id.document_evidence(docs)
    page_evidence = language_id.page_evidence(
        _read_repartitioned(spark, location, "pages")
    )
    evidence = doc_evidence.withColumn(
        "id", struct(col("id").alias("doc_id"))
    ).unionByName(
        page_evidence.withColumn("id", struct(col("id").alias("page_id"))),
        allowMissingColumns=True,
    )
    predictions = language_id.identify_languages(
        evidence, language_id.train_text_model(docs)
    )
    return predictions.select("id.*", "*").drop("id")


def token_shard_contents(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write the documents as wavelet shards, then read them back and summarize each document."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    vocabulary_path = vocabulary_file(WORD_VOCABULARY, vocabularies)
    shards = write_token_shards(docs, vocabulary_path, END_ID, output)
    return shards.documents().select("doc_id", "start", "n_tokens", _checksum())


def _read_repartitioned(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it has too few partitions to use all cores."""
    df = spark.read.parquet(f"{location}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _checksum() -> Column:
    return crc32("ids").alias("ids_crc32")
