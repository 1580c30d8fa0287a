"""Maintain clean tables from raw records, regardless of arrival order or batch boundaries.

See :class:`grantloom.streaming.feed.Feed` for the arguments. Each micro-batch reads and rewrites
only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from grantloom.functions.text import strip
from grantloom.jobs.clean import CLEAN_PATENTS_SQL, CLEAN_RELATIONSHIPS_SQL
from grantloom.operators import cleaning
from grantloom.sources.scratch import materialize
from grantloom.sources.warehouse import Update
from grantloom.streaming.feed import BATCH_BYTES, Feed


def stream_clean_patents(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``clean_patents``. A late record with a lower line number replaces a patent's row.

    The streaming state holds each patent's first record so far. Abstracts are a static table,
    which the first batch buckets by patent ID for lookups in later batches.
    """
    feed = Feed(spark, location, output, interval, batch_bytes)
    raw_abstract = feed.source["raw_abstract"]

    def merge_batch(batch_df: DataFrame, update: Update) -> None:
        if "first_abstracts" not in update.tables:
            abstracts = materialize(cleaning.first_abstracts(raw_abstract))
            update.upsert("first_abstracts", abstracts, "patent_id")
        lookup_keys = batch_df.select(col("delivered_id").alias("patent_id"))
        matched_abstracts = update.tables.matching(
            "first_abstracts", lookup_keys, "patent_id"
        )
        patents = materialize(cleaning.build_clean_patents(batch_df, matched_abstracts))
        update.upsert("clean_patents", patents, "patent_id")

    feed.run(
        "clean_patents",
        cleaning.dedupe_patent_records(feed.stream("raw_patent")),
        merge_batch,
    )
    return feed.store["clean_patents"]


STREAM_CLEAN_PATENTS_SQL = CLEAN_PATENTS_SQL


def stream_relationships(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``bridge`` from the inventor and assignee streams, whichever side arrives first.

    A stream-stream outer join would require a watermark and could not retract an unmatched row.
    Instead, mentions are stored and a patent's rows are rebuilt whenever a new mention arrives.
    """
    feed = Feed(spark, location, output, interval, batch_bytes)
    inventors, assignees = (
        cleaning.filter_valid_patent_ids(feed.stream(table)).select(
            strip("patent_id").alias("patent_id"),
            col("patent_id").alias("delivered_id"),
            lit(side).alias("side"),
            col(party_id_col).alias("party_id"),
        )
        for table, party_id_col, side in [
            ("raw_inventor", "inventor_id", "inventor_id"),
            ("raw_assignee", "assignee_id", "company_id"),
        ]
    )

    def merge_batch(batch_df: DataFrame, update: Update) -> None:
        mentions = batch_df
        if "mentions" in feed.store:
            mentions = batch_df.unionByName(
                feed.store.matching("mentions", batch_df, "patent_id")
            )
        mentions = materialize(mentions.distinct())
        update.upsert("mentions", mentions, "patent_id")
        join_sides = (
            mentions.filter(col("side") == side)
            .select("delivered_id", "party_id")
            .toDF("patent_id", side)
            for side in ("inventor_id", "company_id")
        )
        update.upsert(
            "bridge", materialize(cleaning.bridge(*join_sides).distinct()), "patent_id"
        )

    feed.run("bridge", inventors.unionByName(assignees), merge_batch)
    return feed.store["bridge"]


STREAM_RELATIONSHIPS_SQL = f"SELECT DISTINCT * FROM ({CLEAN_RELATIONSHIPS_SQL})"
