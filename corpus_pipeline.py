"""Preprocessing pipeline that turns raw documents into packed training windows.

Each stage takes a Spark session, the output of the previous stage, and the table directory.
Every stage except the last returns documents with the same columns as its input.
"""

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from grantloom.cli import main
from grantloom.llm import corpus, language_id
from grantloom.llm.jaccard import drop_near_duplicates
from grantloom.llm.packing import pack_documents
from grantloom.llm.queries import END_ID, WORD_VOCABULARY
from grantloom.llm.substrings import remove_repeated_substrings
from grantloom.llm.tokens import vocabulary_file
from grantloom.sources.scratch import materialize

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with an identified language and set ``lang`` to that language.

    The model is trained on the documents' existing labels. Texts that are null, have no letters,
    match no language or are ambiguous are dropped. If there are no labels, language filtering is
    skipped. Rows without an ID are dropped, and IDs are deduplicated by keeping the maximum text.
    """
    model = language_id.train_text_model(docs)
    if model.languages == (language_id.UNDETERMINED,):
        log.warning(
            "No document has a language label to learn from, so none is rejected."
        )
        return corpus.deduplicate_documents(docs)
    return language_id.filter_identified_documents(docs, model)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Texts with
    no words match nothing and are kept. Missing and duplicate IDs are handled as in
    :func:`keep_known_languages`.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and update ``n_chars``.

    Documents with every word removed are dropped. Those with nothing removed are kept unchanged,
    even if null or empty. Missing and duplicate IDs are handled as in :func:`keep_known_languages`.
    """
    # Nest the other columns in a struct so the operator's own columns cannot overwrite them.
    metadata = struct("*").withField("text", lit("")).alias("row")
    cleaned = remove_repeated_substrings(
        docs.select("doc_id", "text", metadata), window=50
    )
    is_unchanged = col("n_removed") == 0
    length = when(is_unchanged, col("row.n_chars")).otherwise(F.length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", length)
    filtered_docs = cleaned.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered_docs.select(row.alias("row")).select("row.*")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's token IDs and position in a 2048-token window.

    A null or empty text yields only the end token. Missing and duplicate document IDs are handled
    as in :func:`keep_known_languages`.
    """
    return pack_documents(docs, vocabulary_file(WORD_VOCABULARY), END_ID, capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table yields no chunks.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor only reruns its active tasks. Only the final output is retained.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filter_stages, (_, final_stage) = STAGES
    with corpus.workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    sys.exit(main(offered={"run": run}))
