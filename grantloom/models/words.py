"""Tokenization of patent titles and abstracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, lower, regexp_extract_all

from grantloom.functions.text import WORD_CHARACTERS


def tokenize_patents(patents: DataFrame) -> DataFrame:
    """Replace ``title`` and ``abstract`` with a ``words`` array of lowercase tokens."""
    text = lower(concat_ws(" ", "title", "abstract"))
    words = regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+"), 0)
    return patents.withColumn("words", words).drop("title", "abstract")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism, if needed, so expensive stages use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
