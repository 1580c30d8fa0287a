"""Base views of the relationships table used by most analyses.

The table's grain is one row per patent, inventor and assignee, so row counts are not patent
counts. Either party id may be null or ``''``, and any id may be missing from its own table. A
party is *known* if its id is non-empty and exists in ``inventors`` or ``companies``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from grantloom.functions.text import non_empty
from grantloom.model import UNNAMED_COUNTRIES, Years
from grantloom.operators.joins import skew_join


def patent_years(patents: DataFrame, years: Years | None) -> DataFrame:
    """Return ``patent_id`` and ``year`` for patents in ``years``, or any non-null year if None."""
    year = col("year")
    return patents.filter(year.between(*years) if years else year.isNotNull()).select(
        "patent_id", "year"
    )


def party_links(relationships: DataFrame, key: str) -> DataFrame:
    """Return ``patent_id`` and the non-empty party id ``key``, keeping duplicates."""
    return relationships.filter(non_empty(key)).select("patent_id", key)


def filter_known_parties(df: DataFrame, parties: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` references a known party."""
    return skew_join(df.filter(non_empty(key)), parties.select(key), key, "left_semi")


def patent_counts(parties: DataFrame, relationships: DataFrame, key: str) -> DataFrame:
    """Return each known, linked party with its ``patent_count``.

    A distinct count shuffles on both party and patent, so even the most skewed party is
    distributed across all tasks, and only one row per party reaches the join.
    """
    counts = (
        party_links(relationships, key)
        .groupBy(key)
        .agg(count_distinct("patent_id").alias("patent_count"))
    )
    return parties.join(counts, key)


def filter_by_country(
    inventors: DataFrame, excluded: Sequence[str] = UNNAMED_COUNTRIES
) -> DataFrame:
    """Keep inventors whose country is neither null nor in ``excluded``."""
    return inventors.filter(
        col("country").isNotNull() & ~col("country").isin(list(excluded))
    )


def country_links(
    inventors: DataFrame,
    relationships: DataFrame,
    excluded: Sequence[str] = UNNAMED_COUNTRIES,
) -> DataFrame:
    """Return known inventors' ``inventor_id``, ``patent_id`` and ``country``, keeping duplicates."""
    countries = filter_by_country(inventors, excluded).select("inventor_id", "country")
    return skew_join(
        party_links(relationships, "inventor_id"), countries, "inventor_id"
    )
