"""Co-occurrence of technology subclasses or inventor countries on the same patents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from grantloom.model import NO_LOCATION, UNNAMED_COUNTRIES
from grantloom.operators.links import country_links
from grantloom.sources.scratch import materialize


def count_code_pairs(df: DataFrame, code_col: str) -> DataFrame:
    """Count co-occurrences for each pair of codes ``a`` < ``b``.

    The counts are ``joint_patents``, ``patents_a``, ``patents_b`` and ``all_patents``.

    Each patent is reduced to a set of codes before the shuffle, so its size is bounded by the
    number of distinct codes regardless of row count. Patents with identical sets are then
    counted, and only the distinct sets are exploded into pairs.
    """
    code_sets = materialize(
        df.dropna(subset=["patent_id", code_col])
        .groupBy("patent_id")
        .agg(sort_array(collect_set(code_col)).alias("codes"))
        .groupBy("codes")
        .agg(count("*").alias("patents"))
    )
    exploded = code_sets.select(
        "codes", "patents", posexplode("codes").alias("index", "a")
    )
    remaining_codes = F.slice("codes", col("index") + 2, size("codes"))
    pair_counts = (
        exploded.select("a", explode(remaining_codes).alias("b"), "patents")
        .groupBy("a", "b")
        .agg(F.sum("patents").alias("joint_patents"))
    )
    code_counts = exploded.groupBy("a").agg(F.sum("patents").alias("patents_a"))
    return (
        pair_counts.join(code_counts, "a")
        .join(code_counts.toDF("b", "patents_b"), "b")
        .withColumn("all_patents", code_sets.agg(F.sum("patents")).scalar())
    )


def subclass_cooccurrence(raw_cpc: DataFrame) -> DataFrame:
    """Return subclass pairs that share patents, with ``lift`` (observed over expected count)."""
    observed = col("joint_patents").cast("double") * col("all_patents")
    expected = col("patents_a").cast("double") * col("patents_b")
    return count_code_pairs(raw_cpc, "cpc_subclass").select(
        col("a").alias("subclass_a"),
        col("b").alias("subclass_b"),
        "joint_patents",
        (observed / expected).alias("lift"),
    )


def country_collaboration(inventors: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return country pairs that share patents, with their Jaccard similarity as ``overlap``."""
    links = country_links(inventors, relationships, (*UNNAMED_COUNTRIES, NO_LOCATION))
    union_size = col("patents_a") + col("patents_b") - col("joint_patents")
    return count_code_pairs(links, "country").select(
        col("a").alias("country_a"),
        col("b").alias("country_b"),
        "joint_patents",
        (col("joint_patents") / union_size).alias("overlap"),
    )
