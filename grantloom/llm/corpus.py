"""Shared corpus helpers for document ids, partition sizing, column names and scratch storage."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    pmod,
    to_json,
    xxhash64,
)

from grantloom.llm.batches import BATCH_BYTES
from grantloom.session import apply_defaults
from grantloom.sources.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents with each other.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept. Texts are shuffled only if there are duplicates.
    """
    valid_df = docs.filter(col("doc_id").isNotNull())
    if not valid_df.groupBy("doc_id").count().filter("count > 1").count():
        return valid_df
    max_row = max_by("row", F.struct("row.text", xxhash64(to_json("row"))))
    nested_df = valid_df.select("doc_id", F.struct("*").alias("row"))
    return nested_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long, and ``text`` with nulls replaced by empty strings."""
    limit_batch_bytes(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def measure_corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    num_rows, num_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return num_rows, num_bytes or 0


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return the partition count for the size limit, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, ceil(total_size / max_partition_size / num_cores))


def hash_partition_id(num_partitions: int | Column, *keys: Column | str) -> Column:
    """Hash the keys to an evenly distributed partition id that is stable across task retries."""
    return pmod(xxhash64(*keys), lit(num_partitions)).cast("int")


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets it."""
    apply_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column of the DataFrame."""
    return "_" * (1 + max(map(len, df.columns)))


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    return df.withColumns(fields).drop(temp_col)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch storage, cleaning up each step's shuffle files once it is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
